"""Connected components of a graph represented as an edge list.

The graph is shrunk by randomised contraction (Bögeholz, Brand and Todor, "In-database Connected
Component Analysis", 2020): every node merges into its neighbour with the lowest hash. Each
iteration removes a constant fraction of the nodes, so even long chains converge quickly. Once the
edge count is below a fixed threshold, the remaining graph is labelled in a single task, which
avoids many small iterations at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, least, lit, pmod

from havenmart.runtime import materialize

MAX_LOCAL_EDGES = 200_000
# Rows that reference a high-degree node are spread across this many salt values to reduce skew.
_NUM_SALTS = 256


def label_connected_components(
    nodes: DataFrame,
    node_column: str,
    edges: DataFrame,
    max_local_edges: int = MAX_LOCAL_EDGES,
) -> DataFrame:
    """Add a ``component`` column that is equal for two nodes if and only if they are connected.

    ``edges`` has two columns of ``node_column`` values and is treated as undirected.
    """
    edges = _normalize_edges(edges)
    leader_maps: list[DataFrame] = []
    while edges.count() > max_local_edges:
        leader_maps.append(_elect_leaders(edges, seed=len(leader_maps)))
        edges = _normalize_edges(
            _replace_with_leaders_salted(edges, ["a", "b"], leader_maps[-1])
        )
    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _label_with_union_find, f"node {node_type}, leader {node_type}"
    )
    for leader_map in reversed(leader_maps):
        labels = _replace_with_leaders_salted(leader_map, ["leader"], labels)
    return _replace_with_leaders(
        nodes.withColumn("component", col(node_column)), "component", labels
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge as ``a < b``, dropping self-loops and duplicates."""
    ordered = edges.toDF("x", "y").selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    return materialize(ordered.filter("a < b").distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-hash node among itself and its neighbours."""
    node_key, neighbour_key = (
        expr(f"(xxhash64({seed}, {column}) AS hash, {column} AS node)")
        for column in ("node", "other")
    )
    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    leader = F.min(least(node_key, neighbour_key))["node"].alias("leader")
    return materialize(symmetric_edges.groupBy("node").agg(leader))


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, *salt_columns: str
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select("node", "leader", *salt_columns).toDF(
        column, "_leader", *salt_columns
    )
    joined = df.join(lookup, [column, *salt_columns], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def _replace_with_leaders_salted(
    df: DataFrame, columns: list[str], leaders: DataFrame
) -> DataFrame:
    """Apply ``_replace_with_leaders`` to skewed columns with a salted join. Scans ``df`` twice.

    Each node's leader row is replicated only to the salt values that occur for that node.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(_NUM_SALTS)))
    node_salts = salted.select(
        explode(array(*columns)).alias("node"), "_salt"
    ).distinct()
    salted_leaders = node_salts.join(leaders, "node")
    for column in columns:
        salted = _replace_with_leaders(salted, column, salted_leaders, "_salt")
    return salted.drop("_salt")


def _label_with_union_find(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find, linking each edge's higher root to its lower root until all roots match."""
    if not (batches := list(batches)):
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(root)}
    )
