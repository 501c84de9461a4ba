"""Yearly time series aggregation and feature engineering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
)

Keys = Sequence[str]

COUNTRY_KEYS = ("country_name",)
CITY_KEYS = ("country_name", "city_name")

LAGS = ("attacks_lag1", "attacks_lag2", "attacks_lag3")
FEATURES = (*LAGS, "mean_3y", "std_3y", "trend_1y", "year_scaled")

# Minimum observed years per series, and the fraction of its complete rows used for training.
MIN_YEARS_TO_EVALUATE = 10
MIN_YEARS_TO_FORECAST = 13
TRAIN_FRACTION = 0.8


def yearly_counts(incidents: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Aggregate located incidents to a yearly ``attack_count``. Years with none have no row."""
    return incidents.groupBy(*keys, "year").agg(F.count("*").alias("attack_count"))


def series_eligibility(series: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Report each series' length, train/test split, and evaluation and forecast eligibility."""
    year_ranges = series.groupBy(*keys).agg(
        F.count("*").alias("observed_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    observed_years = col("observed_years")
    complete_rows = greatest(observed_years - len(LAGS), lit(0))
    return year_ranges.select(
        "*",
        expr("last_year - first_year + 1 - observed_years AS missing_years"),
        complete_rows.alias("complete_rows"),
        _train_row_count(complete_rows).alias("train_rows"),
        (complete_rows - _train_row_count(complete_rows)).alias("test_rows"),
        (observed_years >= MIN_YEARS_TO_EVALUATE).alias("can_evaluate"),
        (observed_years >= MIN_YEARS_TO_FORECAST).alias("can_forecast"),
    )


def _train_row_count(complete_rows: Column) -> Column:
    return floor(complete_rows * TRAIN_FRACTION)


def build_feature_table(
    series: DataFrame, keys: Keys = COUNTRY_KEYS, min_years: int = MIN_YEARS_TO_EVALUATE
) -> DataFrame:
    """Build the seven features, log target and split flag for each year after a series' third.

    Lags are row-based, so they span more calendar years when a series has gaps. The rolling mean
    and standard deviation include the current year's count, and this target leakage inflates
    accuracy measured on these rows. Use ``leak_free_features`` or the backtest for a realistic
    estimate.
    """
    columns = (*keys, "year", "annual_attacks", *FEATURES, "log_target", "is_train")
    return _build_feature_rows(series, keys, min_years).select(*columns)


def _build_feature_rows(series: DataFrame, keys: Keys, min_years: int) -> DataFrame:
    lags = [col(name) for name in LAGS]
    count = col("annual_attacks")
    complete_rows = col("observed_years") - len(LAGS)
    return _add_lags(_filter_by_min_years(series, keys, min_years), keys).withColumns(
        _rolling_features(lags, [count, *lags[:2]], sample=True)
        | {
            "year_scaled": _scale_year(col("year")),
            "log_target": log1p(count),
            "is_train": col("position") <= _train_row_count(complete_rows),
        }
    )


def _filter_by_min_years(series: DataFrame, keys: Keys, min_years: int) -> DataFrame:
    """Keep series with at least ``min_years`` rows, adding their length and year range."""
    series_window = Window.partitionBy(*keys)
    return series.withColumns(
        {
            "observed_years": F.count("*").over(series_window),
            "first_year": F.min("year").over(series_window),
            "last_year": F.max("year").over(series_window),
        }
    ).filter(col("observed_years") >= min_years)


def _add_lags(series: DataFrame, keys: Keys) -> DataFrame:
    """Add the lag columns and keep rows that have all three, with a 1-based ``position``."""
    year_window = Window.partitionBy(*keys).orderBy("year")
    lags = {
        name: lag("annual_attacks", offset).over(year_window)
        for offset, name in enumerate(LAGS, 1)
    }
    return (
        series.withColumn("annual_attacks", col("attack_count").cast("double"))
        .withColumns(lags | {"position": row_number().over(year_window) - len(LAGS)})
        .filter("position > 0")
    )


def _rolling_features(
    lags: Sequence[Column], counts: Sequence[Column], sample: bool
) -> dict[str, Column]:
    """Compute the mean and standard deviation of three counts, and the trend (lag 1 - lag 2)."""
    a, b, c = counts
    sum_of_squares = ((a - b) ** 2 + (b - c) ** 2 + (c - a) ** 2) / 3
    return {
        "mean_3y": (a + b + c) / 3,
        "std_3y": sqrt(sum_of_squares / (2 if sample else 3)),
        "trend_1y": lags[0] - lags[1],
    }


def _scale_year(year: Column) -> Column:
    return (year - col("first_year")) / expr("last_year - first_year")


def _future_features(lags: Column, year: Column) -> dict[str, Column]:
    """Build a future year's features from an array of the preceding counts, latest first.

    That year's count is unknown, so the mean and population standard deviation use the three
    lags. Requires the series' ``first_year`` and ``last_year`` columns.
    """
    lag_cols = [lags[i] for i in range(len(LAGS))]
    rolling_stats = _rolling_features(lag_cols, lag_cols, sample=False)
    return (
        dict(zip(LAGS, lag_cols)) | rolling_stats | {"year_scaled": _scale_year(year)}
    )


def future_feature_vector(lags: Column, year: Column) -> Column:
    """Build a future year's feature vector; ``lags`` must start with the three latest counts."""
    return _to_feature_vector(_future_features(lags, year).values())


def _to_feature_vector(features: Iterable[Column | str]) -> Column:
    """Assemble a feature vector. Single precision stops trees from splitting on rounding noise."""
    return array(*features).cast("array<float>")


def collect_histories(series: DataFrame, keys: Keys, min_years: int) -> DataFrame:
    """Return one row per series: its year range, sorted feature ``rows`` and ``latest_counts``."""
    feature_row = struct(
        "year",
        col("annual_attacks").alias("actual"),
        "log_target",
        "is_train",
        _to_feature_vector(FEATURES).alias("inputs"),
    )
    return (
        _build_feature_rows(series, keys, min_years)
        .groupBy(*keys, "observed_years", "first_year", "last_year")
        .agg(
            sort_array(collect_list(feature_row)).alias("rows"),
            max_by(array("annual_attacks", *LAGS[:2]), "year").alias("latest_counts"),
        )
    )


def next_period_features(
    series: DataFrame, keys: Keys = COUNTRY_KEYS, min_years: int = MIN_YEARS_TO_FORECAST
) -> DataFrame:
    """Build the features for the year after each series' last observed year."""
    next_year = col("last_year") + 1
    features = _future_features(col("latest_counts"), next_year)
    return collect_histories(series, keys, min_years).select(
        *keys,
        next_year.alias("year"),
        *(value.alias(name) for name, value in features.items()),
    )


def leak_free_features(
    series: DataFrame, keys: Keys = COUNTRY_KEYS, min_years: int = MIN_YEARS_TO_EVALUATE
) -> DataFrame:
    """Build features from prior calendar years only, zero-filling the missing years."""
    next_observed_year = lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    gap_filled = (
        _filter_by_min_years(series, keys, min_years)
        .withColumns(
            {
                "observed": col("year"),
                "quiet_until": coalesce(next_observed_year - 1, "year"),
            }
        )
        .withColumn("year", explode(sequence("observed", "quiet_until")))
        .withColumn("attack_count", expr("if(year = observed, attack_count, 0)"))
    )
    lags = [col(name) for name in LAGS]
    rolling_stats = _rolling_features(lags, lags, sample=True)
    return _add_lags(gap_filled, keys).select(
        *keys,
        "year",
        "annual_attacks",
        *LAGS,
        *(value.alias(name) for name, value in rolling_stats.items()),
        expr("year - first_year AS years_since_first"),
    )
