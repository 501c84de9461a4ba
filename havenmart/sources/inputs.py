"""Schemas and readers for the input tables that the library depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The incident register columns that the warehouse uses, in source order.
INCIDENT_TYPES = {
    "eventid": "bigint",
    "iyear": "bigint",
    "imonth": "bigint",
    "iday": "bigint",
    "country_txt": "string",
    "region_txt": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "nkill": "double",
    "nwound": "double",
    "attacktype1_txt": "string",
    "targtype1_txt": "string",
    "gname": "string",
    "weaptype1_txt": "string",
    "summary": "string",
}
INCIDENT_COLUMNS = tuple(INCIDENT_TYPES)
INCIDENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in INCIDENT_TYPES.items())

SCHEMAS = {
    "raw_incidents": INCIDENT_SCHEMA,
    "raw_property_index": (
        "country string, period string, real_house_price_index double, year bigint"
    ),
    "incident_updates": (
        f"update_id bigint, changed_at timestamp_ntz, withdrawn boolean, {INCIDENT_SCHEMA}"
    ),
    "lake_objects": "object_key string, modified_at timestamp_ntz, payload binary",
    "price_responses": (
        "fetch_id bigint, fetched_at timestamp_ntz, http_status int, response_body string"
    ),
    "task_outcomes": (
        "outcome_id bigint, dag_id string, task_id string, status string, "
        "execution_date timestamp_ntz, try_number int, duration double, exception string, "
        "reported_at timestamp_ntz"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all of its columns, including those not declared in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
