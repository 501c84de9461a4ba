"""Primary and foreign key validation. Parquet cannot enforce constraints, so queries check them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, sha2, when

from havenmart.functions.dates import is_impossible_date
from havenmart.operators.dimensions import (
    COUNTRY,
    DATE,
    DIMENSIONS,
    ECONOMY,
    FACT_DIMENSIONS,
    LOCATION,
    NARRATIVE,
    Dimension,
    get_dimension_members,
    narrative_dimension,
)
from havenmart.operators.groups import salted_anti_join
from havenmart.operators.staging import DATE_COLUMNS
from havenmart.runtime import materialize

FACT_TABLE = "fact_attacks"


class ForeignKey(NamedTuple):
    """A reference from ``child`` to the primary key of ``parent``, using the same column name."""

    child: str
    parent: str


PRIMARY_KEYS = {dimension.table: dimension.id for dimension in DIMENSIONS} | {
    FACT_TABLE: "event_id"
}
FOREIGN_KEYS = (
    *(ForeignKey(FACT_TABLE, dimension.table) for dimension in FACT_DIMENSIONS),
    ForeignKey(LOCATION.table, COUNTRY.table),
    ForeignKey(ECONOMY.table, COUNTRY.table),
)


def find_key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    foreign_keys: Iterable[ForeignKey] = (),
) -> DataFrame:
    """Return key violations as ``table_name``, ``key``, ``problem`` and ``row_count``.

    ``problem`` is ``null_key``, ``repeated_key``, or ``missing_key`` when a foreign key has no
    match in the parent table. Each table is scanned once, and all constraints share one
    aggregation that counts how often each key is defined and referenced. Partial aggregation
    reduces a hot key to one row per task, and hashed ids are shuffled as binary at half the size.
    """
    table_names, foreign_keys = list(primary_keys), list(foreign_keys)

    def stack_keys(source_table: str) -> DataFrame:
        key_specs = [(source_table, True)] if source_table in primary_keys else []
        key_specs += [
            (parent, False) for child, parent in foreign_keys if child == source_table
        ]
        stack_args = ", ".join(
            f"{table_names.index(key_table)}, CAST(`{primary_keys[key_table]}` AS string), {is_primary}"
            for key_table, is_primary in key_specs
        )
        return tables[source_table].selectExpr(
            f"stack({len(key_specs)}, {stack_args}) AS (number, key, defines)"
        )

    source_tables = dict.fromkeys([*table_names, *(fk.child for fk in foreign_keys)])
    key_counts = (
        reduce(DataFrame.union, map(stack_keys, source_tables))
        .filter("defines OR key IS NOT NULL")
        .withColumn("hashed", col("key").rlike(r"^[0-9a-f]{32}\z"))
        .groupBy(
            "number", "hashed", expr("if(hashed, unhex(key), binary(key)) AS bytes")
        )
        .agg(count_if("defines").alias("defined"), count("*").alias("rows"))
        .withColumn("key", expr("if(hashed, lower(hex(bytes)), string(bytes))"))
    )
    pk_count = col("defined")
    violation_type = when(pk_count == 0, "missing_key").otherwise(
        _key_violation_type(col("bytes"), pk_count)
    )
    return key_counts.select(
        lit(table_names)[col("number")].alias("table_name"),
        "key",
        violation_type.alias("problem"),
        when(pk_count == 0, col("rows")).otherwise(pk_count).alias("row_count"),
    ).filter("problem IS NOT NULL")


def _key_violation_type(key: Column, row_count: Column) -> Column:
    return when(key.isNull(), "null_key").when(row_count > 1, "repeated_key")


def find_batch_key_violations(attacks: DataFrame) -> DataFrame:
    """Return the event ids in a staged batch that violate the fact or narrative primary key.

    Narratives conflict only when an id has different summaries. Their key is a hash, so it is
    non-null even for a null event id.
    """
    summary_hash = sha2("incident_summary", 256)
    event_counts = (
        narrative_dimension(attacks)
        .groupBy(col("original_event_id").alias("event_id"), summary_hash)
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias(FACT_TABLE), count("*").alias(NARRATIVE.table))
    )
    fact_key = when(col("table_name") == FACT_TABLE, col("event_id").cast("string"))
    violation_type = _key_violation_type(
        fact_key.otherwise(NARRATIVE.key()), col("row_count")
    )
    return (
        event_counts.unpivot(
            "event_id", [FACT_TABLE, NARRATIVE.table], "table_name", "row_count"
        )
        .select("table_name", "event_id", violation_type.alias("problem"), "row_count")
        .filter("problem IS NOT NULL")
    )


def find_batch_violations(attacks: DataFrame) -> DataFrame:
    """Return a staged batch's key violations and impossible dates in a single schema."""
    date_violations = attacks.filter(
        is_impossible_date(*map(col, DATE_COLUMNS))
    ).selectExpr(
        f"'{DATE.table}' AS table_name", "event_id", "'impossible_date' AS problem"
    )
    return find_batch_key_violations(attacks).union(
        date_violations.groupBy(*date_violations.columns).count()
    )


def count_batch_violations(attacks: DataFrame) -> DataFrame:
    """Count build-failing violations in one row, as a pre-write check that reads four columns."""
    event_id = col("event_id")
    has_impossible_date = is_impossible_date(*map(col, DATE_COLUMNS))
    event_counts = attacks.groupBy(event_id).agg(
        count("*").alias("rows"), count_if(has_impossible_date).alias("impossible")
    )
    return event_counts.agg(
        F.sum("rows").alias("staged_rows"),
        F.sum(when(event_id.isNull(), col("rows"))).alias("null_ids"),
        count_if(event_id.isNotNull() & (col("rows") > 1)).alias("repeated_ids"),
        F.sum("impossible").alias("impossible_dates"),
    ).fillna(0)


def find_unknown_references(
    attacks: DataFrame, tables: Mapping[str, DataFrame], row_key: str
) -> DataFrame:
    """Return each incoming incident with every ``dimension`` in ``tables`` that has no match for it.

    ``row_key`` identifies an incoming row; duplicates are reported once. References with a null
    attribute are skipped. The joins are salted by ``row_key`` to avoid skew on frequent locations.
    """
    reference_columns = dict.fromkeys(
        [row_key, *(name for dim in DIMENSIONS for name in dim.attributes)]
    )
    incoming = materialize(attacks.select(*reference_columns).distinct())

    def find_orphans(dimension: Dimension) -> DataFrame:
        unmatched = salted_anti_join(
            incoming,
            get_dimension_members(tables, dimension),
            dimension.attributes,
            row_key,
        )
        return unmatched.selectExpr(
            row_key, f"'{dimension.name}' AS dimension", "event_id"
        )

    return reduce(DataFrame.union, map(find_orphans, DIMENSIONS)).distinct()
