"""Operators for the quarterly house price index, whose values can be revised by later fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from havenmart.functions.dates import is_quarter_between
from havenmart.functions.risk import GROWTH_INDEX_THRESHOLD
from havenmart.operators.groups import get_latest_per_key

# The range of quarters that the warehouse covers.
FIRST_QUARTER = "1970-Q1"
LAST_QUARTER = "2020-Q4"

PRICE_COLUMN = "real_house_price_index"
QUARTER_KEY = ["country", "period"]
INDEX_COLUMNS = (*QUARTER_KEY, PRICE_COLUMN, "year")
VINTAGE_COLUMNS = (*INDEX_COLUMNS, "fetched_at", "fetch_id")


def get_latest_vintages(
    observations: DataFrame,
    first_quarter: str = FIRST_QUARTER,
    last_quarter: str = LAST_QUARTER,
) -> DataFrame:
    """Return the last fetched observation per country and quarter, even if its value is null.

    Ties are broken by the greater fetch id, then by the greater value within one response.
    """
    in_range = observations.filter(
        is_quarter_between(col("period"), first_quarter, last_quarter)
    )
    version_columns = ("fetched_at", "fetch_id", PRICE_COLUMN)
    return get_latest_per_key(
        in_range.select(*VINTAGE_COLUMNS), QUARTER_KEY, version_columns
    )


def upsert_price_index(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming values into the index, adding ``previous_index`` and ``change_type``.

    ``incoming`` must have one row per country and quarter. Duplicates in ``stored`` are resolved
    by keeping the greatest value.
    """
    old_values = stored.groupBy(*QUARTER_KEY).agg(
        F.max(struct(PRICE_COLUMN, "year")).alias("old")
    )
    new_values = incoming.select(
        *QUARTER_KEY, struct(PRICE_COLUMN, "year").alias("new")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old[PRICE_COLUMN].eqNullSafe(new[PRICE_COLUMN]), "unchanged")
        .otherwise("revised")
    )
    return old_values.join(new_values, QUARTER_KEY, "full").select(
        *QUARTER_KEY,
        *(coalesce(new, old)[name].alias(name) for name in (PRICE_COLUMN, "year")),
        old[PRICE_COLUMN].alias("previous_index"),
        change_type.alias("change_type"),
    )


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Summarize the range of values for each country and quarter whose fetched values differ.

    ``crosses_base`` flags quarters with values on both sides of ``GROWTH_INDEX_THRESHOLD``, the
    level at which the investment signal changes.
    """
    version = struct("fetched_at", "fetch_id", PRICE_COLUMN)
    lowest = col("lowest_index")
    highest = col("highest_index")
    return (
        observations.filter(col(PRICE_COLUMN).isNotNull())
        .filter(is_quarter_between(col("period"), FIRST_QUARTER, LAST_QUARTER))
        .groupBy(*QUARTER_KEY)
        .agg(
            count("*").alias("vintages"),
            min_by(PRICE_COLUMN, version).alias("first_index"),
            max_by(PRICE_COLUMN, version).alias("latest_index"),
            F.min(PRICE_COLUMN).alias("lowest_index"),
            F.max(PRICE_COLUMN).alias("highest_index"),
        )
        .filter(lowest < highest)
        .withColumn(
            "crosses_base",
            (lowest <= GROWTH_INDEX_THRESHOLD) & (highest > GROWTH_INDEX_THRESHOLD),
        )
    )
