"""Grid search for the tree count, depth and learning rate that perform best across all series.

Walk-forward validation runs within the training years, so the held-out years stay unseen. Each
validation year is predicted from earlier counts only, as in a real forecast. Scoring the regular
feature rows instead would reward models that exploit target leakage from the year's own count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, lit, row_number, transform

from havenmart.forecast.features import (
    COUNTRY_KEYS,
    MIN_YEARS_TO_FORECAST,
    Keys,
    collect_histories,
    future_feature_vector,
)
from havenmart.forecast.learners import (
    COUNTRY_LEARNERS,
    GradientBoosting,
    LearnerPair,
    RandomForest,
    Learner,
)
from havenmart.forecast.models import fit_and_predict, repartition_series
from havenmart.forecast.scoring import accuracy
from havenmart.runtime import create_small_df

CANDIDATES: tuple[Learner, ...] = (
    *COUNTRY_LEARNERS,
    *(
        GradientBoosting(trees=trees, depth=depth, rate=rate)
        for trees in (30, 100)
        for depth in (1, 2, 3)
        for rate in (0.03, 0.1)
    ),
    *(
        RandomForest(trees=trees, depth=depth)
        for trees in (30, 100)
        for depth in (2, 3, 5)
    ),
)
# (training end, validation end) for each fold, as fractions of the series length.
FOLDS = ((0.4, 0.6), (0.6, 0.8))

_CANDIDATE_SCHEMA = "candidate string, model string, trees int, depth int, learning_rate double, is_current boolean"


def search_parameters(
    series: DataFrame,
    keys: Keys = COUNTRY_KEYS,
    candidates: Sequence[Learner] = CANDIDATES,
) -> DataFrame:
    """Return one row per candidate with its validation scores, ranked within its model type.

    ``mean_accuracy`` weights every series equally and determines ``model_rank``.
    ``is_current`` marks the hyperparameters used by the daily forecast.
    """
    learners = {str(index): learner for index, learner in enumerate(candidates)}
    scores = (
        _cross_validate(
            collect_histories(series, keys, MIN_YEARS_TO_FORECAST), keys, learners
        )
        .groupBy("candidate", *keys)
        .agg(
            accuracy().alias("accuracy"),
            count("*").alias("years"),
            expr("sum(pow(log1p(predicted) - log1p(actual), 2)) AS squared"),
        )
        .groupBy("candidate")
        .agg(
            count("*").alias("series"),
            F.sum("years").alias("validation_rows"),
            expr("round(avg(accuracy), 6) AS mean_accuracy"),
            expr("round(sqrt(sum(squared) / sum(years)), 6) AS log_rmse"),
        )
    )
    candidate_rows = [
        (
            name,
            learner.label,
            learner.trees,
            learner.depth,
            getattr(learner, "rate", None),
            learner in COUNTRY_LEARNERS,
        )
        for name, learner in learners.items()
    ]
    rank_window = Window.partitionBy("model").orderBy(
        desc("mean_accuracy"), "trees", "depth", "learning_rate"
    )
    return (
        create_small_df(series.sparkSession, candidate_rows, _CANDIDATE_SCHEMA)
        .join(scores, "candidate")
        .drop("candidate")
        .withColumn("model_rank", row_number().over(rank_window))
    )


def select_best_learners(search_results: DataFrame) -> LearnerPair:
    """Return the top-ranked learner of each model type, or its default if it has no results."""
    boosting, forest = COUNTRY_LEARNERS
    for best in search_results.filter("model_rank = 1").collect():
        if best.model == GradientBoosting.label:
            boosting = GradientBoosting(
                trees=best.trees, depth=best.depth, rate=best.learning_rate
            )
        else:
            forest = RandomForest(trees=best.trees, depth=best.depth)
    return boosting, forest


def _cross_validate(
    histories: DataFrame, keys: Keys, learners: dict[str, Learner]
) -> DataFrame:
    """Return ``actual`` and ``predicted`` for every ``candidate``, series and validation year."""

    def build_validation_features(row: Column) -> Column:
        return future_feature_vector(row["inputs"], row["year"])

    folds_sql = ", ".join(
        f"(int({train_end} * size(rows)) AS trained, int({validation_end} * size(rows)) AS seen)"
        for train_end, validation_end in FOLDS
    )
    tasks = (
        repartition_series(histories)
        .selectExpr("*", f"inline(array({folds_sql}))")
        .withColumn("validation", expr("slice(rows, trained + 1, seen - trained)"))
        .select(
            *keys,
            explode(lit(list(learners))).alias("model"),
            expr("slice(rows, 1, trained) AS training"),
            transform("validation", build_validation_features).alias("cases"),
            "validation.actual",
        )
    )
    explode_sql = "inline(arrays_zip(actual, predictions)) AS (actual, predicted)"
    return fit_and_predict(tasks, keys, learners).selectExpr(
        *keys, "model AS candidate", explode_sql
    )
