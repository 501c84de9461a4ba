"""Pre-load data quality checks and reconciliation of records excluded from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    when,
)

from havenmart.functions.dates import is_impossible_date
from havenmart.functions.keys import all_not_null
from havenmart.functions.numbers import is_constant
from havenmart.functions.places import fold_spelling, is_valid_coordinate
from havenmart.operators.groups import add_group_aggregates
from havenmart.operators.mart import COUNTRY_YEAR_KEYS
from havenmart.operators.staging import (
    DATE_COLUMNS,
    LAST_PLACEHOLDER_YEAR,
    LOCATION_COLUMNS,
    has_valid_year,
    standardize_incident_columns,
)
from havenmart.runtime import materialize

# Reports that match on all of these columns are treated as duplicates of one incident.
DUPLICATE_MATCH_COLUMNS = (
    *DATE_COLUMNS,
    "country_name",
    "latitude",
    "longitude",
    "attack_type",
    "target_type",
    "weapon_type",
    "group_name",
)
_SHA256_HEX_LENGTH = 64


def add_rule_violations(updates: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the validation rules an update fails (empty if valid).

    Withdrawals contain only an id, so the other rules do not apply to them.
    """
    is_upsert = ~col("withdrawn")
    is_valid_year = (col("iyear") > LAST_PLACEHOLDER_YEAR).eqNullSafe(True)
    has_impossible_date = is_impossible_date(col("iyear"), col("imonth"), col("iday"))
    rules = {
        "missing_id": isnull("eventid"),
        "bad_year": is_upsert & ~is_valid_year,
        "impossible_date": is_upsert & is_valid_year & has_impossible_date,
        "bad_coordinates": is_upsert
        & ~is_valid_coordinate(col("latitude"), col("longitude")),
        "negative_casualties": is_upsert & expr("nkill < 0 OR nwound < 0"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return updates.withColumn("broken_rules", array_compact(violations))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's null count, distinct count, top value frequency and padded strings.

    The table is scanned once and unpivoted, with one value column per data type to avoid casting
    numbers to strings. Long strings are replaced by their SHA-256 hash to reduce shuffle size.
    """
    data_types = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_columns = ["text", *(f"value_{i}" for i in range(1, len(data_types)))]

    def build_stack_row(position: int, name: str, column_type: str) -> str:
        value_exprs = (
            f"`{name}`" if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in data_types
        )
        return ", ".join([str(position), *value_exprs])

    stack_args = ", ".join(
        build_stack_row(position, *column) for position, column in enumerate(df.dtypes)
    )
    text = col("text")
    is_padded = text.startswith(" ") | text.endswith(" ")
    text_or_hash = when(octet_length(text) < _SHA256_HEX_LENGTH, text).otherwise(
        sha2(text, 256)
    )
    value_counts = (
        df.selectExpr(f"stack({len(df.columns)}, {stack_args})")
        .toDF("position", *value_columns)
        .withColumns({"padded": is_padded, "text": text_or_hash})
        .groupBy("position", "padded", *value_columns)
        .count()
    )
    is_null = expr(
        " AND ".join(f"{value_column} IS NULL" for value_column in value_columns)
    )
    frequency = col("count")
    column_stats = value_counts.groupBy("position").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(~is_null, frequency)).alias("top_value_rows"),
        F.sum(when(col("padded"), frequency)).alias("padded_count"),
    )
    column_names = posexplode(lit(df.columns)).alias("position", "column_name")
    all_columns = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return all_columns.join(column_stats, "position", "left").drop("position").fillna(0)


def reconcile_mart(raw_incidents: DataFrame, economy: DataFrame) -> DataFrame:
    """Count raw incidents per country by outcome: ``in_mart`` or the first exclusion reason."""
    exclusion_reason = (
        when(~has_valid_year().eqNullSafe(True), "bad_year")
        .when(~all_not_null(*DATE_COLUMNS), "no_date")
        .when(~all_not_null(*LOCATION_COLUMNS), "no_location")
    )
    incident_counts = (
        standardize_incident_columns(raw_incidents)
        .groupBy(*COUNTRY_YEAR_KEYS, exclusion_reason.alias("flaw"))
        .agg(count("*").alias("incidents"), F.sum("killed").alias("killed"))
    )
    price_coverage = economy.groupBy("country_name").agg(
        collect_set("year").alias("priced_years")
    )
    price_outcome = (
        when(isnull("priced_years"), "no_price_country")
        .when(~array_contains("priced_years", col("year")), "no_price_year")
        .otherwise("in_mart")
    )
    return (
        incident_counts.join(price_coverage, "country_name", "left")
        .groupBy("country_name", coalesce("flaw", price_outcome).alias("outcome"))
        .agg(F.sum("incidents").alias("incidents"), F.sum("killed").alias("killed"))
    )


def find_unmatched_countries(attacks: DataFrame, economy: DataFrame) -> DataFrame:
    """Return country names found in only one source, with a suggested match from the other.

    The ``suggestion`` differs only in case, surrounding spaces or Unicode normalization form.
    If several names match, the one with the most rows is chosen.
    """
    combined = attacks.selectExpr("'incidents' AS side", *COUNTRY_YEAR_KEYS).union(
        economy.selectExpr("'prices' AS side", *COUNTRY_YEAR_KEYS)
    )
    country_stats = materialize(
        combined.filter("country_name IS NOT NULL")
        .groupBy("side", "country_name")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .withColumn("folded", fold_spelling(col("country_name")))
    )
    candidates = country_stats.replace(
        {"incidents": "prices", "prices": "incidents"}, subset=["side"]
    )
    suggestions = candidates.groupBy("side", "folded").agg(
        expr("min_by(country_name, (-row_count, country_name)) AS suggestion")
    )
    return (
        country_stats.join(candidates, ["side", "country_name"], "left_anti")
        .join(suggestions, ["side", "folded"], "left")
        .drop("folded")
    )


def find_duplicate_reports(attacks: DataFrame) -> DataFrame:
    """Return reports that match on ``DUPLICATE_MATCH_COLUMNS``, with each set's lowest event id."""
    candidates = attacks.filter("month > 0 AND day > 0").filter(
        all_not_null("country_name", "latitude", "longitude")
    )
    aggregates = {
        "first_event_id": F.min("event_id"),
        "report_count": count("*"),
        "tolls_differ": ~is_constant("killed"),
    }
    duplicates = add_group_aggregates(
        candidates,
        DUPLICATE_MATCH_COLUMNS,
        aggregates,
        spread_by="event_id",
        having=col("report_count") > 1,
    )
    return duplicates.select("event_id", *aggregates)
