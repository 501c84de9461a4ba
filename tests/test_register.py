"""Tests that merging updates gives the same tables regardless of batching, order or replays."""

import math

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from havenmart.operators.changes import apply_updates
from havenmart.plans import register
from havenmart.plans.register import IncidentRegister
from havenmart.queries.changes_sql import INCIDENT_UPSERT, INCREMENTAL_MART_REFRESH
from havenmart.queries.common import read_raw_tables
from havenmart.sources.inputs import INCIDENT_COLUMNS, read_input
from tests.support import (
    assert_matches_sql,
    make_incident,
    price,
    collect_sorted_rows,
    table,
    update,
    make_withdrawal,
)


@pytest.fixture
def deliver(spark, store):
    incident_rows = [make_incident(1), make_incident(2, iyear=2002, nkill=0.1)]
    price_rows = [price("Arden", f"{year}-Q1", 120.0) for year in (2001, 2002, 2003)]
    incident_register = IncidentRegister(store)
    incident_register.load(
        table(spark, "raw_incidents", incident_rows),
        table(spark, "raw_property_index", price_rows),
    )

    def merge_and_collect(*updates):
        incident_register.merge(table(spark, "incident_updates", updates))
        return collect_sorted_rows(incident_register.read(), "eventid", "iyear", "city")

    return merge_and_collect


def test_tombstone_persists_until_newer_update(store, deliver):
    assert deliver(make_withdrawal(5, 1, day=9), update(6, None)) == [
        (2, 2002, "Alpha")
    ]
    assert deliver(update(9, 1, day=8), update(6, None)) == [(2, 2002, "Alpha")]
    assert deliver(update(7, 1, day=9, city=None)) == [
        (1, 2001, None),
        (2, 2002, "Alpha"),
    ]
    assert collect_sorted_rows(
        store.read(register.UPDATES_WITHOUT_ID), "update_id"
    ) == [(6,)]


def test_mart_is_updated_when_incident_changes_year(store, deliver):
    for _ in range(2):
        deliver(update(1, 1, iyear=2003), update(2, 3, iyear=2002, nkill=0.2))
    deliver(make_withdrawal(3, 3))
    mart_rows = collect_sorted_rows(
        store.read(register.LIVE_MART), "year", "total_attacks", "total_killed"
    )
    assert mart_rows == [(2002, 1, 0.1), (2003, 1, 1.0)]


@pytest.mark.parametrize("slip", [1e20, math.inf, math.nan])
def test_mart_recovers_after_invalid_death_count_is_corrected(store, deliver, slip):
    deliver(update(1, 3, nkill=slip))
    deliver(update(2, 3, nkill=4.0))
    assert collect_sorted_rows(store.read(register.LIVE_MART), "year", "total_killed")[
        0
    ] == (2001, 5.0)


def test_partially_failed_merge_publishes_nothing(store, deliver, monkeypatch):
    release_before = store.release()
    original_write = store.write

    def fail_on_mart_write(name, df):
        if name == register.LIVE_MART:
            raise OSError("disk full")
        return original_write(name, df)

    monkeypatch.setattr(store, "write", fail_on_mart_write)
    with pytest.raises(OSError, match="disk full"):
        deliver(make_withdrawal(1, 1))
    assert store.release() == release_before


@pytest.mark.parametrize("fold_share", [0.0, 10.0], ids=["folding", "compacting"])
def test_overlapping_out_of_order_batches_match_full_rebuild(
    spark, odd_data, store, fold_share
):
    incident_register = IncidentRegister(store, tidy_after=2, fold_share=fold_share)
    incident_register.load(*read_raw_tables(spark, odd_data))
    updates_df = read_input(spark, odd_data, "incident_updates")
    for remainders in ([2], [0, 2], [1], [0]):
        incident_register.merge(
            updates_df.filter((col("update_id") % 3).isin(remainders))
        )
    assert len(store.files(register.REGISTER_DELTA).folders) < 2
    assert_matches_sql(
        incident_register.read().select(*INCIDENT_COLUMNS), odd_data, INCIDENT_UPSERT
    )
    rebuild_sql = (
        f"SELECT * EXCLUDE (previous_signal) FROM ({INCREMENTAL_MART_REFRESH})"
    )
    assert_matches_sql(store.read(register.LIVE_MART), odd_data, rebuild_sql)


def test_apply_updates_matches_reference_upsert(spark, odd_data):
    base_df, updates_df = (
        read_input(spark, odd_data, name)
        for name in ("raw_incidents", "incident_updates")
    )
    assert_matches_sql(apply_updates(base_df, updates_df), odd_data, INCIDENT_UPSERT)


def test_every_update_is_accepted_or_quarantined_unmodified(spark, odd_data, store):
    updates_df = read_input(spark, odd_data, "incident_updates")
    for batch_df in (updates_df.filter("update_id > 303"), updates_df):
        register.validate_updates(store, batch_df)
    quarantined_df = store.read(register.QUARANTINED_UPDATES).drop("broken_rules")
    combined_df = store.read(register.ACCEPTED_UPDATES).union(quarantined_df)
    assert not quarantined_df.isEmpty() and collect_sorted_rows(
        combined_df
    ) == collect_sorted_rows(updates_df.distinct())


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast joins and AQE partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


def test_incidents_without_updates_are_not_shuffled(spark, as_if_large):
    columns = {name: lit(value) for name, value in make_incident(0).items()} | {
        "eventid": col("id")
    }
    incidents_df = spark.range(200, numPartitions=2).withColumns(columns)
    updates_df = table(spark, "incident_updates", [update(1, 1), make_withdrawal(2, 2)])
    partition_counts_df = (
        apply_updates(incidents_df, updates_df).groupBy(spark_partition_id()).count()
    )
    assert sorted(row_count for _, row_count in partition_counts_df.collect()) == [
        1,
        98,
        100,
    ]
