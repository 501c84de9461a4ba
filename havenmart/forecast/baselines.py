"""Two naive baseline forecasts that need no training, used to benchmark the tree models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, max_by

from havenmart.forecast.features import (
    COUNTRY_KEYS,
    LAGS,
    MIN_YEARS_TO_EVALUATE,
    MIN_YEARS_TO_FORECAST,
    Keys,
    build_feature_table,
)
from havenmart.forecast.scoring import regression_metrics, select_best_model
from havenmart.functions.risk import risk_score

LAST_VALUE = "last_value"
MEAN_OF_THREE = "mean_of_three"
ACCURACY_COLUMNS = {model: f"{model}_accuracy" for model in (LAST_VALUE, MEAN_OF_THREE)}


def baseline_metrics(series: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Compute error metrics for both baselines on the same holdout years as the tree models."""
    return regression_metrics(_score_holdout(series, keys, MIN_YEARS_TO_EVALUATE), keys)


def baseline_predictions(series: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Build a predictions table using the more accurate baseline for each series.

    A series' last year is always in the holdout set, so the aggregation that scores the
    baselines also provides the counts to forecast from.
    """
    best_models = select_best_model(
        _score_holdout(series, keys, MIN_YEARS_TO_FORECAST),
        keys,
        ACCURACY_COLUMNS,
        expr("max(year) + 1 AS prediction_year"),
        max_by(_predictions_by_model("annual_attacks", *LAGS[:2]), "year").alias(
            "next_year"
        ),
    )
    predicted = expr("round(next_year[model_used], 2)")
    return best_models.select(
        *keys,
        "prediction_year",
        predicted.alias("predicted_attacks"),
        risk_score(predicted).alias("risk_score"),
        *ACCURACY_COLUMNS.values(),
        "winner_accuracy",
        "model_used",
    )


def _score_holdout(series: DataFrame, keys: Keys, min_years: int) -> DataFrame:
    holdout_df = build_feature_table(series, keys, min_years).filter("NOT is_train")
    model_predictions = explode(_predictions_by_model(*LAGS)).alias(
        "model", "predicted"
    )
    return holdout_df.select(
        "*", col("annual_attacks").alias("actual"), model_predictions
    )


def _predictions_by_model(lag1_col: str, lag2_col: str, lag3_col: str) -> Column:
    """Build a map column of baseline name to prediction from the three latest counts."""
    mean_expr = f"({lag1_col} + {lag2_col} + {lag3_col}) / 3"
    return expr(f"map('{LAST_VALUE}', {lag1_col}, '{MEAN_OF_THREE}', {mean_expr})")
