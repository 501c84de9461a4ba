"""Forecast metrics. ``scored`` has one ``actual`` and ``predicted`` value per model and year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from havenmart.forecast.features import Keys
from havenmart.functions.numbers import TOLERANCE, is_constant, snap_to_zero
from havenmart.functions.risk import HIGH_ATTACK_THRESHOLD


def accuracy(condition: Column | None = None) -> Column:
    """Return an aggregate for 100 minus the mean absolute percentage error, floored at 0.

    If ``condition`` is given, only matching rows are included. Errors are relative to the actual
    count plus 1, which keeps small counts from dominating.
    """
    error = expr("abs(actual - predicted) / (actual + 1)")
    mean_error = avg(error if condition is None else when(condition, error))
    return greatest(100 - 100 * mean_error, lit(0.0))


def select_best_model(
    scored: DataFrame,
    keys: Keys,
    accuracy_columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compare the accuracy of two models per series and record the better one as ``model_used``.

    ``accuracy_columns`` maps each model to its output column name. Ties go to the first model.
    ``extra_aggs`` are additional aggregates to compute per series.
    """
    aggs = (
        accuracy(col("model") == model).alias(name)
        for model, name in accuracy_columns.items()
    )
    accuracies = scored.groupBy(*keys).agg(*aggs, *extra_aggs)
    (first_model, first_column), (second_model, second_column) = (
        accuracy_columns.items()
    )
    first_accuracy = col(first_column)
    second_accuracy = col(second_column)
    first_wins = first_accuracy >= second_accuracy - TOLERANCE
    return accuracies.withColumns(
        {
            "winner_accuracy": when(first_wins, first_accuracy).otherwise(
                second_accuracy
            ),
            "model_used": when(first_wins, first_model).otherwise(second_model),
        }
    )


def regression_metrics(scored: DataFrame, keys: Keys) -> DataFrame:
    """Compute MAE, RMSE and R2 per series and model.

    R2 compares the error with the variance of the actual counts and can be negative. When the
    actual counts are constant, it is 1 for a perfect fit and 0 otherwise.
    """
    error = col("actual") - col("predicted")
    mae = avg(F.abs(error))
    mse = avg(error * error)
    perfect_fit = (sqrt(mse) <= TOLERANCE).cast("double")
    r2 = snap_to_zero(1 - try_divide(mse, var_pop("actual")))
    return scored.groupBy(*keys, "model").agg(
        count("*").alias("test_rows"),
        mae.alias("mae"),
        # RMSE equals MAE when all errors have the same magnitude; rounding must not put it lower.
        greatest(sqrt(mse), mae).alias("rmse"),
        when(is_constant("actual"), perfect_fit).otherwise(r2).alias("r2"),
    )


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Average each model's metrics across countries, weighting every country equally."""
    means = (avg(name).alias(name) for name in ("mae", "rmse", "r2"))
    return metrics.groupBy("model").agg(count("*").alias("countries"), *means)


def forecast_skill(backtest: DataFrame) -> DataFrame:
    """Compare backtest errors with a naive baseline that repeats the previous count.

    Rows are grouped by that count's order of magnitude: ``previous_from`` is 1, 10, 100 and so on.
    A positive ``skill`` is the fraction of the baseline error that the models remove.
    ``false_alarms`` and ``missed_alarms`` count the false positives and false negatives for the
    maximum risk score.
    """
    predicted_high, actual_high = (
        col(name) > HIGH_ATTACK_THRESHOLD for name in ("predicted_attacks", "actual")
    )
    magnitude = expr("bigint(pow(10, floor(log10(previous)))) AS previous_from")
    return (
        backtest.groupBy(magnitude)
        .agg(
            count("*").alias("forecasts"),
            avg("absolute_error").alias("mae"),
            expr("avg(abs(actual - previous)) AS previous_mae"),
            count_if(predicted_high & ~actual_high).alias("false_alarms"),
            count_if(~predicted_high & actual_high).alias("missed_alarms"),
        )
        .withColumn("skill", 1 - try_divide("mae", "previous_mae"))
    )
