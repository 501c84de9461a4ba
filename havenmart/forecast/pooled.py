"""A pooled model across all cities, so that cities with short histories also get a forecast.

The model is a linear regression on the log scale. Its features are exponentially weighted means
of a city's full history at several decay factors. A year without incidents counts as 0.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expm1, greatest, lit, log1p, sequence

from havenmart.forecast.features import CITY_KEYS, Keys
from havenmart.runtime import materialize

# Fraction of a year's weight retained one year later. 0 uses only the previous year.
DECAY_FACTORS = (0.0, 0.5, 0.8, 0.95)
# Just enough ridge penalty to keep the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-4


def pooled_forecast(series: DataFrame, keys: Keys = CITY_KEYS) -> DataFrame:
    """Predict the latest year in the data for every series that started before it.

    The model is trained on earlier years only, so ``predicted`` can be evaluated against
    ``actual`` and compared with ``previous`` as a naive baseline.
    """
    series = materialize(series)
    min_year, max_year = series.agg(F.min("year"), F.max("year")).first()
    target_year = lit(max_year).cast("long")
    examples = materialize(build_yearly_examples(series, keys, target_year))
    if max_year is None or max_year - min_year < 2:
        log_count = log1p("previous")
    else:
        log_count = _fit_pooled_model(examples.filter(col("year") < target_year))
    # Round so that Spark's nondeterministic summation order does not affect the result.
    predicted = F.round(expm1(greatest(log_count, lit(0.0))), 6)
    return examples.filter(col("year") == target_year).select(
        *keys, "year", "previous", "actual", predicted.alias("predicted")
    )


def _feature_expressions() -> dict[str, str]:
    """Return SQL for the weighted mean log count and log weighted mean count per decay factor."""

    def weighted_mean(column: str, decay: float) -> str:
        return f"sum(if(age > 0, {1 - decay}D * pow({decay}D, age - 1) * {column}, 0))"

    expressions = {}
    for index, decay in enumerate(DECAY_FACTORS):
        expressions[f"mean_log_{index}"] = weighted_mean("log_count", decay)
        if decay:
            expressions[f"log_mean_{index}"] = (
                f"log1p({weighted_mean('attack_count', decay)})"
            )
    return expressions


def build_yearly_examples(
    series: DataFrame, keys: Keys, last_year: Column
) -> DataFrame:
    """Return one row per series for each year after its first, up to ``last_year``.

    The data is repartitioned by key before each count is exploded to the years it contributes to,
    so the exploded rows are aggregated within their partition and never shuffled.
    """
    return (
        series.repartition(*keys)
        .selectExpr(
            *keys, "year AS seen", "attack_count", "log1p(attack_count) AS log_count"
        )
        .withColumn("year", explode(sequence("seen", last_year)))
        .withColumn("age", F.expr("year - seen"))
        .groupBy(*keys, "year")
        .agg(
            F.expr("max(age) > 0 AS has_past"),
            F.expr("sum(if(age = 0, attack_count, 0)) AS actual"),
            F.expr("sum(if(age = 1, attack_count, 0)) AS previous"),
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in _feature_expressions().items()
            ),
        )
        .filter("has_past")
    )


def _fit_pooled_model(examples: DataFrame) -> Column:
    """Fit the regression and return its prediction as an expression over the feature columns."""
    feature_cols = list(_feature_expressions())
    labelled = examples.select(*feature_cols, log1p("actual").alias("label"))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled)
    terms = (
        col(name) * float(coef) for name, coef in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
