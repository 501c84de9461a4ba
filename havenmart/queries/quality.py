"""Entry points for data quality checks on incoming batches and loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.operators import constraints, quality
from havenmart.operators.dimensions import DIMENSIONS
from havenmart.plans.register import QUARANTINED_UPDATES, validate_updates
from havenmart.plans.warehouse import get_warehouse_builders
from havenmart.queries.common import (
    create_scratch_store,
    read_staged_attacks,
    read_staged_economy,
    read_staged_updates,
)
from havenmart.sources.inputs import read_input, read_input_all_columns


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would fail a build if the updates were loaded unmerged."""
    return constraints.find_batch_key_violations(read_staged_updates(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each incoming update, the dimensions that are missing the referenced member."""
    builders = get_warehouse_builders(
        read_staged_attacks(spark, data_dir), read_staged_economy(spark, data_dir)
    )
    dim_tables = {dim.table: builders[dim.table]() for dim in DIMENSIONS}
    violations_df = constraints.find_unknown_references(
        read_staged_updates(spark, data_dir), dim_tables, "update_id"
    )
    return violations_df.withColumnRenamed("event_id", "eventid")


def update_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the updates, quarantine invalid ones, and return one row per rule violation."""
    store = create_scratch_store(spark)
    validate_updates(store, read_input(spark, data_dir, "incident_updates"))
    quarantined_df = store.read(QUARANTINED_UPDATES)
    return quarantined_df.selectExpr(
        "update_id", "explode(broken_rules) AS rule_name", "eventid"
    )


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for every column of the raw incident table."""
    return quality.profile_columns(
        read_input_all_columns(spark, data_dir, "raw_incidents")
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's raw incidents by outcome: included in the mart, or exclusion reason."""
    raw_incidents_df = read_input(spark, data_dir, "raw_incidents")
    return quality.reconcile_mart(
        raw_incidents_df, read_staged_economy(spark, data_dir)
    )


def country_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names present in only one source and suggest matches for new mapping rules."""
    attacks_df = read_staged_attacks(spark, data_dir)
    economy_df = read_staged_economy(spark, data_dir)
    return quality.find_unmatched_countries(attacks_df, economy_df)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate incidents with different IDs, which inflate the mart's counts."""
    return quality.find_duplicate_reports(read_staged_attacks(spark, data_dir))
