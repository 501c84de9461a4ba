"""Tests for row numbering, group aggregates and connected components against Python references."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from havenmart.operators.changes import diff_releases, fingerprint
from havenmart.operators.components import label_connected_components
from havenmart.operators.geography import find_hotspots
from havenmart.operators.groups import (
    add_group_aggregates,
    salted_anti_join,
    left_join_lookup,
    bloom_anti_join,
)
from havenmart.operators.numbering import add_row_numbers
from havenmart.operators.staging import stage_attacks
from havenmart.runtime import create_small_df
from tests.support import make_incident, collect_sorted_rows, table


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as a large table would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, hash(id)) AS time")
    numbered_df = add_row_numbers(df, [desc("time"), col("id")], "n", first=11)
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.time, row.id))
    assert sorted(numbered_df.collect()) == [
        (n, *row) for n, row in enumerate(sorted_rows, 11)
    ]
    assert max(count_rows_per_partition(numbered_df)) < 1000


def test_group_aggregates_spread_skewed_key_across_partitions(spark, uncoalesced):
    df = spark.range(6000).selectExpr("id", "if(id < 4000, NULL, id div 2) AS key")
    totals_df = add_group_aggregates(
        df.hint("merge"), ["key"], {"size": F.count("*")}, "id"
    )
    assert sorted(totals_df.select("id", "size").collect()) == [
        (row_id, 4000 if row_id < 4000 else 2) for row_id in range(6000)
    ]
    assert max(count_rows_per_partition(totals_df)) < 2000


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["salted", "broadcast"])
def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, uncoalesced, broadcast_rows
):
    df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "if(id < 4000, 0, id) AS key"
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "'found' AS name").hint("merge")
    joined_df = left_join_lookup(df, lookup_df, ["key"], "id", broadcast_rows)
    assert joined_df.columns == ["key", "id", "name"]
    assert sorted(joined_df.select("id", "name").collect()) == [
        (row_id, "found" if row_id < 4000 else None) for row_id in range(6000)
    ]
    assert max(count_rows_per_partition(joined_df)) < 2000


def test_salted_anti_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(6000).selectExpr(
        "id", "if(id < 4000, 0, nullif(id, 4001)) AS key"
    )
    unmatched_df = salted_anti_join(
        df, session.range(4002, 6000).toDF("key"), ["key"], "id"
    )
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(4001))
    assert max(count_rows_per_partition(unmatched_df)) < 1500


@pytest.mark.parametrize("remainder_edges", [0, 40, 10_000])
def test_connected_components_match_reference(spark, remainder_edges):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 260)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    edges += [(5, 4), (410, 410)]
    component_by_node = {node: {node} for node in range(420)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    labelled_df = label_connected_components(
        spark.range(420),
        "id",
        create_small_df(spark, edges, "x bigint, y bigint"),
        remainder_edges,
    )
    components = labelled_df.groupBy("component").agg(collect_list("id")).collect()
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, {frozenset(members) for members in component_by_node.values()})
    )


def test_hotspots_connect_diagonal_cells_but_do_not_cross_antimeridian(spark):
    diagonal = [(step / 4, -step / 4) for step in range(60)]
    points = [*diagonal, (40.0, 180.0), (40.0, -180.0), (40.25, -180.0)]
    rows = [
        make_incident(1, latitude=lat, longitude=lon)
        for lat, lon in points
        for _ in range(3)
    ]
    hotspots_df = find_hotspots(stage_attacks(table(spark, "raw_incidents", rows)))
    actual_df = hotspots_df.select(
        "hotspot_row", "hotspot_col", "hotspot_cells", "hotspot_incidents"
    )
    assert set(actual_df.collect()) == {
        (0, 0, 60, 180),
        (160, 720, 1, 3),
        (160, -720, 2, 6),
    }


def test_diff_releases_distinguishes_null_from_empty_and_zero(spark):
    schema = "eventid int, n double, text string"
    old = [(1, None, None), (2, None, "a"), (3, 1.0, None), (4, None, None)]
    new = [(1, None, None), (2, 0.0, "A"), (3, 1.0, ""), (5, None, None)]
    assert collect_sorted_rows(
        diff_releases(*(create_small_df(spark, rows, schema) for rows in (old, new)))
    ) == [
        (2, "changed", "n,text"),
        (3, "changed", "text"),
        (4, "removed", None),
        (5, "added", None),
    ]


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def fingerprint_rows(*rows):
        return fingerprint(create_small_df(spark, rows, "a string, b string"))

    assert (
        fingerprint_rows(("x", None), ("y", "z"))
        == fingerprint_rows(("y", "z"), ("x", None))
        != fingerprint_rows((None, "x"), ("y", "z"))
    )


@pytest.mark.parametrize("words", [1, 16, 500_000], ids=["full", "crowded", "sparse"])
def test_bloom_anti_join_is_exact_at_any_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr("havenmart.operators.groups.BROADCAST_ROWS", words)
    rows = list(enumerate([None, None, 3, 4, *range(-500, 500)]))
    excluded_keys = [None, 3, 2**40 + 1, *range(0, 900, 3)]
    unmatched_df = bloom_anti_join(
        create_small_df(spark, rows, "n int, key int"),
        create_small_df(spark, zip(excluded_keys), "key bigint"),
        "key",
    )
    assert sorted(unmatched_df.collect()) == [
        (n, k) for n, k in rows if k is None or k not in excluded_keys
    ]
