"""Read the incident register from the CSV files under ``incidents/`` in the raw bucket."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from havenmart.sources.csv_files import read_csv_headers, read_csv_records
from havenmart.sources.files import list_files
from havenmart.sources.inputs import INCIDENT_COLUMNS, INCIDENT_TYPES
from havenmart.sources.locations import PathLike

INCIDENT_FOLDER = "incidents"

ACCEPTED_COLUMNS = ("source_key", *INCIDENT_COLUMNS, "other_columns")
REJECTED_COLUMNS = ("source_key", "reason", "record")

# Column metadata key that stores a typed column's original name from the CSV header.
_HEADER_COLUMN = "header"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def is_incident_file() -> Column:
    """Return whether ``object_key`` is an incident CSV, not a marker file or partial upload."""
    key = col("object_key")
    return key.startswith(f"{INCIDENT_FOLDER}/") & key.endswith(".csv")


def list_incident_files(spark: SparkSession, lake: PathLike) -> DataFrame:
    """List the incident files currently in the raw bucket."""
    return list_files(spark, lake, [INCIDENT_FOLDER]).filter(is_incident_file())


def read_incident_files(listing_df: DataFrame, lake: PathLike) -> DataFrame:
    """Parse the listed files into typed incidents and rejected records.

    Accepted rows have a null ``reason`` and populate ``ACCEPTED_COLUMNS``. Rejected rows populate
    ``REJECTED_COLUMNS``, with the record as raw text or, if its field count is correct, as JSON.
    """
    numeric_types = {
        name: dtype for name, dtype in INCIDENT_TYPES.items() if dtype != "string"
    }
    parsed_df = read_csv_records(listing_df, lake, INCIDENT_COLUMNS).withColumns(
        {
            f"{name}_number": _parse_number(col(name), dtype)
            for name, dtype in numeric_types.items()
        }
    )
    invalid_columns_sql = ", ".join(
        f"if({name} IS NOT NULL AND {name}_number IS NULL, '{name}', NULL)"
        for name in numeric_types
    )
    reason = when(
        col("malformed_record").isNotNull(), "wrong number of fields"
    ).otherwise(
        expr(f"'not a number: ' || nullif(concat_ws(', ', {invalid_columns_sql}), '')")
    )
    record_json = to_json(struct(*INCIDENT_COLUMNS, "other_columns"))
    record = when(col("reason").isNotNull(), coalesce("malformed_record", record_json))
    return parsed_df.withColumn("reason", reason).select(
        "source_key",
        *(
            col(f"{c}_number").alias(c) if c in numeric_types else c
            for c in INCIDENT_COLUMNS
        ),
        "other_columns",
        "reason",
        record.alias("record"),
    )


def infer_file_columns(listing_df: DataFrame, lake: PathLike) -> DataFrame:
    """Profile every column found in any header: file count, value counts and inferred type."""
    headers_df = read_csv_headers(listing_df, lake).select(
        explode(array_distinct("header")).alias("column_name"),
        lit(True).alias("is_header"),
    )
    fields_df = read_csv_records(listing_df, lake, columns=()).select(
        explode("other_columns").alias("column_name", "value"),
        lit(False).alias("is_header"),
    )
    value = col("value")
    counts_df = (
        fields_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if("is_header").alias("file_count"),
            count_if(~col("is_header") & value.isNull()).alias("null_count"),
            F.count(value).alias("value_count"),
            count_if(~value.rlike(_DECIMAL_PATTERN)).alias("non_numeric_count"),
            F.count(_parse_number(value, "bigint")).alias("whole_count"),
        )
    )
    inferred_type = (
        when(expr("non_numeric_count > 0 OR value_count = 0"), "string")
        .when(expr("whole_count = value_count"), "bigint")
        .otherwise("double")
    )
    return counts_df.withColumn("inferred_type", inferred_type).drop("whole_count")


def build_typed_extra_columns(
    listing_df: DataFrame, lake: PathLike, reserved_names: Iterable[str]
) -> dict[str, Column]:
    """Build expressions that cast each column outside ``INCIDENT_COLUMNS`` to its inferred type.

    Spark column names are case-insensitive, so a name gets a numeric suffix if it is empty or
    collides, ignoring case, with ``reserved_names`` or another extra column.
    """
    extras_df = infer_file_columns(listing_df, lake).filter(
        ~col("column_name").isin(*INCIDENT_COLUMNS)
    )
    used_names = {"", *map(str.lower, reserved_names)}
    columns = {}
    for header, dtype in sorted(
        extras_df.select("column_name", "inferred_type").collect()
    ):
        candidates = chain([header], (f"{header}_{suffix}" for suffix in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        raw_value = try_element_at("other_columns", lit(header))
        value = raw_value if dtype == "string" else _parse_number(raw_value, dtype)
        columns[name] = value.alias(name, metadata={_HEADER_COLUMN: header})
    return columns


def unpivot_extra_columns(incidents_df: DataFrame) -> DataFrame:
    """Unpivot to one row per incident and typed extra column, with one value column per type."""
    dtypes = ("bigint", "double", "string")

    def build_cell(field: StructField) -> Column:
        field_type = field.dataType.simpleString()
        value = col(f"`{field.name.replace('`', '``')}`")
        values = (
            value if dtype == field_type else lit(None).cast(dtype) for dtype in dtypes
        )
        return struct(
            lit(field.metadata[_HEADER_COLUMN]), lit(field_type), *values
        ).cast(cell_type)

    value_fields = ", ".join(f"{dtype}_value {dtype}" for dtype in dtypes)
    cell_type = f"struct<column_name string, stored_type string, {value_fields}>"
    cells = array(
        *(
            build_cell(field)
            for field in incidents_df.schema
            if _HEADER_COLUMN in field.metadata
        )
    )
    return incidents_df.select(
        "source_key", "eventid", inline(cells.cast(f"array<{cell_type}>"))
    )


def _parse_number(text: Column, dtype: str) -> Column:
    """Parse ``text`` as a number, or return null. A plain cast would accept spaces and 'inf'."""
    pattern = _INTEGER_PATTERN if dtype == "bigint" else _DECIMAL_PATTERN
    return when(text.rlike(pattern), text.try_cast(dtype))
