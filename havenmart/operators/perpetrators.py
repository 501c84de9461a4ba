"""Profiles and networks of perpetrator groups. Both operators take staged incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when

from havenmart.operators.components import label_connected_components
from havenmart.operators.dimensions import casualties
from havenmart.operators.groups import add_group_aggregates
from havenmart.operators.staging import DATE_COLUMNS, UNKNOWN
from havenmart.runtime import materialize


def build_perpetrator_profiles(attacks: DataFrame) -> DataFrame:
    """Summarize each group's incidents, casualties, active years, country count and top target.

    Grouping sets pre-aggregate each group by year, by country and by target in one scan. Profiles
    are computed from those subtotals, which are few even for the most active group.
    """
    grouping_columns = ("year", "country_name", "target_type")
    subtotals = (
        attacks.filter("group_name IS NOT NULL")
        .groupingSets(
            [("group_name", name) for name in grouping_columns],
            "group_name",
            *grouping_columns,
        )
        .agg(count("*").alias("incidents"), F.sum(casualties()).alias("casualties"))
    )
    is_year_subtotal = col("year").isNotNull()
    target_sort_key = expr("if(target_type IS NULL, NULL, (-incidents, target_type))")
    return subtotals.groupBy("group_name").agg(
        F.sum(when(is_year_subtotal, col("incidents"))).alias("incidents"),
        F.sum(when(is_year_subtotal, col("casualties"))).alias("total_casualties"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count("year").alias("active_years"),
        count("country_name").alias("countries"),
        min_by("target_type", target_sort_key).alias("main_target"),
    )


def find_linked_groups(attacks: DataFrame) -> DataFrame:
    """Find networks of known groups, linking two if they attacked the same city on the same day.

    Each group gets an edge to the alphabetically first group for that city and day. This gives
    the same connected components as linking every pair, with at most one edge per incident.
    """
    city_day_keys = ["country_name", "city_name", *DATE_COLUMNS]
    attributed_attacks = attacks.filter(
        expr("month > 0 AND day > 0 AND country_name IS NOT NULL")
        & (col("city_name") != UNKNOWN)
        & (col("group_name") != UNKNOWN)
    )
    co_occurrences = add_group_aggregates(
        attributed_attacks.select("event_id", "group_name", *city_day_keys),
        city_day_keys,
        {"first_group": F.min("group_name"), "last_group": F.max("group_name")},
        spread_by="event_id",
        having=col("first_group") != col("last_group"),
    )
    labeled_groups = label_connected_components(
        attributed_attacks.select("group_name").distinct(),
        "group_name",
        co_occurrences.select("group_name", "first_group"),
    )
    return add_group_aggregates(
        materialize(labeled_groups),
        ["component"],
        {"network_name": F.min("group_name"), "network_size": count("*")},
        spread_by="group_name",
    ).drop("component")
