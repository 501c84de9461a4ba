"""Input readers and scratch storage helpers shared by the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.forecast.features import COUNTRY_KEYS, Keys, yearly_counts
from havenmart.operators import mart, staging
from havenmart.runtime import make_scratch_path
from havenmart.sources.files import write_objects
from havenmart.sources.inputs import read_input
from havenmart.sources.locations import Location, resolve_location
from havenmart.sources.price_replies import write_landing_responses
from havenmart.sources.store import TableStore


def create_scratch_location(spark: SparkSession, label: str) -> Location:
    """Return an unused folder in the cluster's shared storage."""
    return resolve_location(spark, make_scratch_path(spark, label))


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the cluster's shared storage."""
    return TableStore(spark, create_scratch_location(spark, "store"))


def landed_lake(spark: SparkSession, data_dir: str) -> Location:
    """Write ``lake_objects`` as files to a new raw bucket and return its location."""
    lake = create_scratch_location(spark, "bucket") / "raw"
    write_objects(read_input(spark, data_dir, "lake_objects"), lake)
    return lake


def landed_replies(spark: SparkSession, data_dir: str) -> Location:
    """Write ``price_responses`` as JSON files to a new landing folder and return its location."""
    landing_folder = create_scratch_location(spark, "replies")
    write_landing_responses(
        read_input(spark, data_dir, "price_responses"), landing_folder
    )
    return landing_folder


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw incidents and the raw price index."""
    return (
        read_input(spark, data_dir, "raw_incidents"),
        read_input(spark, data_dir, "raw_property_index"),
    )


def read_staged_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the incidents that have a valid year."""
    return staging.stage_attacks(read_input(spark, data_dir, "raw_incidents"))


def read_staged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed and stage its incidents that have a valid year."""
    return staging.stage_updates(read_input(spark, data_dir, "incident_updates"))


def read_staged_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarterly prices, with country names normalised to match the incident data."""
    return staging.stage_economy(read_input(spark, data_dir, "raw_property_index"))


def read_located_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged incidents that have a date and a location."""
    return staging.located(read_staged_attacks(spark, data_dir))


def read_security_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the mart's two inputs, security metrics and prices, aggregated by country and year."""
    return (
        mart.security_metrics(read_located_attacks(spark, data_dir)),
        mart.aggregate_annual_prices(read_staged_economy(spark, data_dir)),
    )


def build_incident_series(
    spark: SparkSession, data_dir: str, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Count located incidents per year, grouped by ``keys``."""
    return yearly_counts(read_located_attacks(spark, data_dir), keys)
