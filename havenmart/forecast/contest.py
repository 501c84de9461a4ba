"""Per-series model selection and forecasting with two tree models.

Both models are trained on a series' earlier years and evaluated on its latest, held-out years.
The best model is refit on all years and predicts the next year.

Accuracy and error metrics always use unclipped predictions. A reported count is clipped only if
it lies more than ``overshoot`` outside its series' range on the log scale; pass ``math.inf`` to
disable clipping.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
)

from havenmart.forecast.features import (
    COUNTRY_KEYS,
    MIN_YEARS_TO_EVALUATE,
    MIN_YEARS_TO_FORECAST,
    Keys,
    collect_histories,
    future_feature_vector,
)
from havenmart.forecast.learners import (
    COUNTRY_LEARNERS,
    EVALUATION_LEARNERS,
    GradientBoosting,
    LearnerPair,
    RandomForest,
    Learner,
)
from havenmart.forecast.models import (
    DEFAULT_MAX_OVERSHOOT,
    fit_and_attach_ensemble,
    fit_and_predict,
    predict_count,
    repartition_series,
)
from havenmart.forecast.scoring import regression_metrics, select_best_model
from havenmart.functions.risk import risk_score
from havenmart.runtime import materialize

ACCURACY_COLUMNS = {
    GradientBoosting.label: "xgb_accuracy",
    RandomForest.label: "rf_accuracy",
}


def predict_train_and_holdout(
    series: DataFrame,
    learner: Learner,
    keys: Keys = COUNTRY_KEYS,
    overshoot: float = DEFAULT_MAX_OVERSHOOT,
) -> DataFrame:
    """Return one model's ``predicted`` and ``actual`` counts for training and holdout years."""
    histories = repartition_series(
        collect_histories(series, keys, MIN_YEARS_TO_EVALUATE)
    )
    return _fit_on_train_split(
        histories, keys, [learner], all_years=True, overshoot=overshoot
    ).drop("model")


def evaluate_models(
    series: DataFrame,
    keys: Keys = COUNTRY_KEYS,
    learners: LearnerPair = EVALUATION_LEARNERS,
) -> DataFrame:
    """Compute each model's MAE, RMSE and R2 on the holdout years of every series."""
    scored = _fit_on_train_split(
        repartition_series(collect_histories(series, keys, MIN_YEARS_TO_EVALUATE)),
        keys,
        learners,
    )
    return regression_metrics(scored, keys)


def _fit_on_train_split(
    histories: DataFrame,
    keys: Keys,
    learners: Sequence[Learner],
    all_years: bool = False,
    overshoot: float = math.inf,
) -> DataFrame:
    """Fit every model on each series' training split and predict the holdout or all years."""
    holdout_rows = expr("filter(rows, each -> NOT each.is_train)")
    to_predict = histories.withColumn(
        "asked", col("rows") if all_years else holdout_rows
    )
    tasks = to_predict.select(
        *keys,
        explode(lit([learner.label for learner in learners])).alias("model"),
        expr("filter(rows, each -> each.is_train) AS training"),
        col("asked.inputs").alias("cases"),
        *(f"asked.{name}" for name in ("year", "is_train", "actual")),
    )
    fitted = fit_and_predict(tasks, keys, index_by_label(learners), overshoot)
    yearly_rows = arrays_zip(
        "year", "is_train", "actual", col("predictions").alias("predicted")
    )
    return fitted.select(*keys, "model", inline(yearly_rows))


def index_by_label(learners: Sequence[Learner]) -> dict[str, Learner]:
    """Index learners by label, the value stored in the ``model`` and ``model_used`` columns."""
    return {learner.label: learner for learner in learners}


def select_best_models(
    series: DataFrame, keys: Keys, learners: LearnerPair
) -> DataFrame:
    """Return each series' history and accuracies as a task to refit its best model on all years."""
    histories = materialize(collect_histories(series, keys, MIN_YEARS_TO_FORECAST))
    num_series = histories.count()
    scored = _fit_on_train_split(
        repartition_series(histories, num_series), keys, learners
    )
    best_models = histories.join(
        select_best_model(scored, keys, ACCURACY_COLUMNS), list(keys)
    )
    return repartition_series(best_models, num_series).selectExpr(
        "*", "model_used AS model", "rows AS training"
    )


def next_year_inputs() -> Column:
    """Build the feature vector for the year after a series' last observed year."""
    return future_feature_vector(col("latest_counts"), col("last_year") + 1)


def _forecast_output_columns(prediction_col: str) -> list[Column]:
    return [
        F.round(prediction_col, 2).alias("predicted_attacks"),
        F.round(risk_score(col(prediction_col)), 2).alias("risk_score"),
    ]


def forecast_next_year(
    series: DataFrame,
    keys: Keys = COUNTRY_KEYS,
    learners: LearnerPair = COUNTRY_LEARNERS,
    overshoot: float = DEFAULT_MAX_OVERSHOOT,
) -> DataFrame:
    """Forecast each series' count and risk score one year ahead using its best model.

    Values are rounded to two decimals only after all comparisons have been made.
    """
    tasks = select_best_models(series, keys, learners).withColumn(
        "cases", array(next_year_inputs())
    )
    accuracy_cols = (*ACCURACY_COLUMNS.values(), "winner_accuracy")
    return (
        fit_and_predict(tasks.drop("rows"), keys, index_by_label(learners), overshoot)
        .withColumn("predicted", col("predictions")[0])
        .select(
            *keys,
            "observed_years",
            expr("last_year + 1 AS prediction_year"),
            *_forecast_output_columns("predicted"),
            *(F.round(name, 2).alias(name) for name in accuracy_cols),
            "model_used",
        )
    )


def forecast_years_ahead(
    series: DataFrame,
    years: int = 5,
    keys: Keys = COUNTRY_KEYS,
    learners: LearnerPair = COUNTRY_LEARNERS,
    overshoot: float = DEFAULT_MAX_OVERSHOOT,
) -> DataFrame:
    """Forecast several years recursively from one fit, feeding each prediction back as a lag."""

    def prepend_prediction(counts: Column, horizon: Column) -> Column:
        features = future_feature_vector(counts, col("last_year") + horizon)
        return concat(array(predict_count(col("ensemble"), features)), counts)

    counts_latest_first = aggregate(
        sequence(lit(1), lit(years)), "latest_counts", prepend_prediction
    )
    forecast_steps = posexplode(reverse(F.slice(counts_latest_first, 1, years))).alias(
        "step", "predicted"
    )
    tasks = select_best_models(series, keys, learners).drop("rows")
    return (
        fit_and_attach_ensemble(tasks, keys, index_by_label(learners), overshoot)
        .select(*keys, "last_year", "model_used", forecast_steps)
        .select(
            *keys,
            expr("step + 1 AS horizon"),
            expr("last_year + step + 1 AS prediction_year"),
            *_forecast_output_columns("predicted"),
            "model_used",
        )
    )


def backtest(
    series: DataFrame,
    years: int = 3,
    keys: Keys = COUNTRY_KEYS,
    learners: LearnerPair = COUNTRY_LEARNERS,
) -> DataFrame:
    """Run a walk-forward backtest, forecasting each of the latest years from prior years only.

    The history before each target year is treated as a separate series, so all folds go
    through the standard model selection together.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(desc("year"))
    ranked = materialize(
        series.withColumns(
            {
                "age": row_number().over(latest_first_window),
                "previous": lead("attack_count").over(latest_first_window),
            }
        )
    )
    target_ranks = explode(expr(f"sequence(1, least(age - 1, {years}))"))
    fold_series = ranked.filter("age > 1").withColumn("age", target_ranks)
    forecasts = forecast_next_year(fold_series, [*keys, "age"], learners)
    return forecasts.join(
        ranked.filter(col("age") <= years), [*keys, "age"]
    ).selectExpr(
        *keys,
        "year",
        "observed_years AS history_years",
        "attack_count AS actual",
        "previous",
        "predicted_attacks",
        "model_used",
        "round(abs(attack_count - predicted_attacks), 2) AS absolute_error",
    )
