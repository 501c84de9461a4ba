"""Aggregations and metrics for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    grouping_id,
    inline,
    lit,
    struct,
)

from havenmart.operators.numbering import add_row_numbers
from havenmart.runtime import materialize

MAP_ROW_LIMIT = 2000
MAP_COLUMNS = (
    "event_id",
    "year",
    "month",
    "latitude",
    "longitude",
    "country_name",
    "city_name",
    "killed",
)
DETAIL_COLUMNS = ("country_name", "risk_score", "predicted_attacks", "model_used")
# Names of the winning model's accuracy column across predictions schema versions, newest first.
ACCURACY_COLUMN_NAMES = ("winner_accuracy", "model_accuracy")
TOP_COUNTRIES_LIMIT = 10
NO_FORECAST_LABEL = "N/A"


def yearly_trend(incidents: DataFrame) -> DataFrame:
    """Aggregate worldwide incident, killed and wounded totals by year."""
    return incidents.groupBy("year").agg(*_casualty_aggregates())


def merge_yearly_trends(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two yearly trends by summing their totals for each year."""
    totals = (F.sum(name).alias(name) for name in left.columns if name != "year")
    return left.unionByName(right).groupBy("year").agg(*totals)


def build_casualty_rollup(incidents: DataFrame) -> DataFrame:
    """Roll up totals at world, region, country and country-year level, labeled by ``grain``.

    Pre-aggregates at the finest grain so the rollup does not replicate each incident per level.
    """
    group_cols = ("region_name", "country_name", "year")
    lethal_count = count_if(col("killed") > 0).alias("lethal")
    grain = lit(["year", "country", "region", "world"])[bit_count(grouping_id())]
    total_cols = ("total_attacks", "total_killed", "total_wounded")
    return (
        incidents.groupBy(*group_cols)
        .agg(*_casualty_aggregates(), lethal_count)
        .rollup(*group_cols)
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in (*total_cols, "lethal")),
        )
        .selectExpr(
            "grain", *group_cols, *total_cols, "lethal / total_attacks AS lethal_share"
        )
    )


def _casualty_aggregates() -> list[Column]:
    return [
        count("*").alias("total_attacks"),
        F.sum("killed").alias("total_killed"),
        F.sum("wounded").alias("total_wounded"),
    ]


def get_most_recent_incidents(
    incidents: DataFrame, limit: int = MAP_ROW_LIMIT
) -> DataFrame:
    """Return the latest incidents by year and month, breaking ties by ``event_id``."""
    return incidents.orderBy(desc("year"), desc("month"), "event_id").limit(limit)


def recent_locations(incidents: DataFrame, limit: int = MAP_ROW_LIMIT) -> DataFrame:
    """Return the dashboard's map points. Expects incidents with a date and location."""
    return get_most_recent_incidents(incidents.select(*MAP_COLUMNS), limit)


def get_latest_signals(mart: DataFrame) -> DataFrame:
    """Return the signals for the latest year in the mart, numbered by descending price.

    Null prices sort first so those countries stay visible. ``mart`` is scanned twice, so it
    should be a materialized table.
    """
    latest = mart.filter(col("year") == mart.agg(F.max("year")).scalar()).select(
        "country_name", "year", "investment_signal", "property_index", "total_attacks"
    )
    order_by = [desc_nulls_first("property_index"), asc("country_name")]
    return add_row_numbers(latest, order_by, "sort_order")


def compute_headline_metrics(trend: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with total incidents, total deaths, the peak year and the safest country."""
    by_risk = predictions.orderBy(
        "risk_score", "predicted_attacks", desc("country_name")
    )
    totals = trend.selectExpr(
        "coalesce(sum(total_attacks), 0) AS total_attacks",
        "coalesce(sum(total_killed), 0) AS total_killed",
        "max_by(year, (total_attacks, -year)) AS peak_year",
    )
    safest_country = by_risk.select("country_name").limit(1).scalar()
    return totals.withColumn(
        "safest_country", coalesce(safest_country, lit(NO_FORECAST_LABEL))
    )


def _risk_sort_order() -> list[Column]:
    return [desc("risk_score"), desc("predicted_attacks"), asc("country_name")]


def rank_by_risk(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank predictions by descending risk.

    The last row is flagged ``is_safest``, and ``headline_year`` comes from the first row.
    """
    selected = predictions.select(
        "country_name",
        "prediction_year",
        "predicted_attacks",
        "risk_score",
        *extra_cols,
    )
    ranked = add_row_numbers(materialize(selected), _risk_sort_order(), "risk_rank")
    bounds = ranked.selectExpr(
        "(max(risk_rank) AS last, min_by(prediction_year, risk_rank) AS year)"
    )
    return ranked.withColumn("ends", bounds.scalar()).selectExpr(
        *ranked.columns,
        "risk_rank = ends.last AS is_safest",
        "ends.year AS headline_year",
    )


def top_risk(predictions: DataFrame, limit: int = TOP_COUNTRIES_LIMIT) -> DataFrame:
    """Return the highest-risk countries and the model that produced each score."""
    return predictions.select(*DETAIL_COLUMNS).orderBy(*_risk_sort_order()).limit(limit)


def select_prediction_details(predictions: DataFrame) -> DataFrame:
    """Select the detail panel's columns from any version of the predictions schema."""
    available_cols = [
        name for name in ACCURACY_COLUMN_NAMES if name in predictions.columns
    ]
    accuracy = col(available_cols[0]) if available_cols else lit(None).cast("double")
    return predictions.select(*DETAIL_COLUMNS, accuracy.alias("accuracy"))


def build_model_scoreboard(
    predictions: DataFrame, accuracy_columns: Mapping[str, str]
) -> DataFrame:
    """Compute win counts and mean accuracy for two models.

    ``accuracy_columns`` maps each model label to its accuracy column. Means are 0 for legacy
    tables without those columns. Empty input returns no rows.
    """
    has_accuracy = set(accuracy_columns.values()) <= set(predictions.columns)
    means = [
        avg(name) if has_accuracy else lit(0.0) for name in accuracy_columns.values()
    ]
    model_stats = [
        struct(
            lit(model).alias("model"),
            count_if(col("model_used") == model).alias("wins"),
            model_mean.alias("mean_accuracy"),
            (model_mean - other_mean).alias("accuracy_lead"),
        )
        for model, model_mean, other_mean in zip(
            accuracy_columns, means, reversed(means)
        )
    ]
    return (
        predictions.agg(
            count("*").alias("countries"), array(*model_stats).alias("lines")
        )
        .filter("countries > 0")
        .select("countries", inline("lines"))
        .withColumn("win_share", col("wins") / col("countries"))
        .select(
            "model", "countries", "wins", "win_share", "mean_accuracy", "accuracy_lead"
        )
    )
