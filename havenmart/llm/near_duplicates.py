"""Cluster near-duplicate documents using LSH over banded DartMinHash signatures.

Two texts are connected by an edge if the weighted Jaccard similarity of their shingles reaches a
threshold, and each connected component is a cluster. Signatures only generate candidates: texts
that match in a band share a bucket, and every edge is verified against the actual shingles. Buckets
are never capped or expanded into all pairs:

1. Identical texts are deduplicated into a single node.
2. Each bucket member is compared with the bucket's most central member. This resolves a group of
   near duplicates of any size in linear time.
3. In buckets that still span several components, members are pruned if too much of their weight is
   in unique shingles for them to match anything. This resolves texts that only share a passage.
4. Remaining members outside the central member's component are compared with all other members, in
   tiles of bounded size. Each tile emits at most one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from havenmart.llm.darts import ShingleBags, band_hashes, minhash_signatures
from havenmart.llm.frames import (
    document_key,
    nest_rows,
    salted_join,
    settle,
    broadcast_or_salted_join,
    text_key,
)
from havenmart.llm.words import map_slices, split_batches
from havenmart.operators.components import label_connected_components
from havenmart.operators.groups import add_group_aggregates

# Fixed cost, in shingles, added to each text to bound the number of texts per tile.
_PER_TEXT_OVERHEAD = 256
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    Shingles are ``shingle_words`` words long, ignoring ASCII case and punctuation. The default
    weighting, 1 + ln(occurrences), stops a repeated phrase from dominating its text. With the
    default bands, the false negative rate is 3e-6 for a pair at similarity 0.8 and 7e-9 at 0.85.
    ``block_shingles`` bounds the size of a block (half a tile) and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 1 << 16

    def bags(self, texts: pa.Array) -> ShingleBags:
        return ShingleBags.of(texts, self.shingle_words, self.weighting)


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (its cluster's minimum id) and ``class_size`` in rows.

    Texts with no words are only clustered with identical texts. ``class_id`` is null only if every
    id in the cluster is null.
    """
    sketches, clusters = _cluster_documents(docs, config)
    joined = broadcast_or_salted_join(
        sketches.select("doc_id", "key", "node"), clusters, "node", col("key")
    )
    return joined.select("doc_id", col("keeper.doc_id").alias("class_id"), "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, picking arbitrarily among duplicate rows."""
    _, clusters = _cluster_documents(docs, config)
    canonical_keys = clusters.filter("first = keeper").select("keeper.key")
    keyed_docs = nest_rows(docs).withColumn(
        "key", document_key(col("row.doc_id"), col("row.text"))
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated rows cause no skew.
    ranked = keyed_docs.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return (
        ranked.filter("n = 1").join(canonical_keys, "key", "left_semi").select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and the per-node cluster assignments.

    Sketches map each row to its ``node``. Assignments hold each node's ``first`` row and the
    canonical row of its cluster (``keeper``).
    """

    @arrow_udf("struct<cost bigint, weight double, buckets array<bigint>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_sketch_texts, config), texts)

    text = col("text")
    keyed_docs = docs.select("doc_id", "text").withColumns(
        {"key": document_key(col("doc_id"), text), "node": text_key(text)}
    )
    sketched_docs = keyed_docs.withColumn("sketch", compute_sketches(text))
    sketches = settle(sketched_docs.select("doc_id", "key", "node", "sketch.*"))
    nodes = settle(
        sketches.groupBy("node").agg(
            count("*").alias("copies"),
            F.min(struct(isnull("doc_id").alias("last"), "doc_id", "key")).alias(
                "first"
            ),
            *(first(name).alias(name) for name in ("cost", "weight", "buckets")),
        )
    )
    edges = _find_duplicate_edges(keyed_docs, nodes, config)
    labelled_nodes = settle(
        label_connected_components(
            nodes.select("node", "copies", "first"), "node", edges
        )
    )
    cluster_aggs = {"keeper": F.min("first"), "class_size": F.sum("copies")}
    return sketches, settle(
        add_group_aggregates(labelled_nodes, ["component"], cluster_aggs, "node")
    )


def _find_duplicate_edges(
    keyed_docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between nodes whose connected components are the near-duplicate clusters."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = settle(
        add_group_aggregates(
            node_buckets, ["bucket"], {"n": count("*")}, "node", col("n") > 1
        )
    )
    node_stats = collisions.groupBy("node").agg(F.sum("n").alias("centrality"))
    node_stats = settle(
        node_stats.join(nodes.select("node", "first.key", "cost", "weight"), "node")
    )
    candidates = broadcast_or_salted_join(
        keyed_docs, node_stats.select("key"), "key", col("key"), "left_semi"
    )
    texts = settle(candidates.select("node", "text").dropDuplicates(["node"]))

    singletons = collisions.join(node_stats, "node").withColumn(
        "component", col("node")
    )
    star_edges = _compare_candidates(
        _group_buckets_by_centre(singletons), texts, config
    )
    labelled_nodes = label_connected_components(
        node_stats.drop("key"), "node", star_edges
    )
    labelled_members = settle(collisions.filter("n > 2").join(labelled_nodes, "node"))
    bucket_aggs = {
        "mixed": F.min("component") != F.max("component"),
        "lightest": F.min("weight"),
    }
    unresolved = settle(
        add_group_aggregates(
            labelled_members, ["bucket"], bucket_aggs, "node", col("mixed")
        )
    )
    if unresolved.isEmpty():
        return star_edges
    remaining_groups = _group_buckets_by_centre(
        _filter_by_shared_weight(unresolved, texts, config)
    )
    return star_edges.union(_compare_candidates(remaining_groups, texts, config))


def _group_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Group buckets by their centre, the member that shares buckets with the most texts.

    Members outside the centre's component are flagged as ``probing``.
    """
    members = settle(
        members.select("bucket", "node", "component", "centrality", "cost")
    )
    centre_agg = {"centre": F.max(struct("centrality", "node", "component"))}
    return add_group_aggregates(members, ["bucket"], centre_agg, "node").select(
        xxhash64("centre.node").alias("group"),
        "node",
        "component",
        "cost",
        (col("component") != col("centre.component")).alias("probing"),
    )


def _filter_by_shared_weight(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingle weight with other members to reach the threshold.

    Texts with weights x and y need a shared weight of t (x + y) / (1 + t) to reach similarity t.
    """
    member_texts = texts.join(members.select("node"), "node", "left_semi")
    shingles = member_texts.mapInArrow(
        partial(_shingle_rows, config),
        "shingle bigint, high bigint, low bigint, weight double",
    )
    unique_weights = (
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in ("high", "low", "weight")),
        )
        .filter("n = 1 AND weight > 0")
        .groupBy("high", "low")
        .agg(F.sum("weight").alias("private"))
        .select(
            unhex(format_string("%016x%016x", "high", "low")).alias("node"), "private"
        )
    )
    t, weight = config.threshold, col("weight")
    min_overlap = (
        t / (1 + t) * (weight + greatest("lightest", t * weight)) * (1 - _TOLERANCE)
    )
    return members.join(unique_weights, "node", "left").filter(
        weight - zeroifnull("private") >= min_overlap
    )


def _compare_candidates(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components by comparing each ``probing`` node with its whole ``group``.

    Each group is split into blocks, with probing nodes in the first blocks and all other nodes in
    the rest. A tile is a pair of distinct blocks, the first of which holds probing nodes.
    """

    def count_blocks(condition: Column) -> Column:
        blocks_by_cost = ceil(
            F.sum(when(condition, col("cost"))) / config.block_shingles
        )
        return least(blocks_by_cost, count_if(condition))

    is_probe = col("probing")
    node_hash = xxhash64("node")
    block_counts = {
        "active": count_blocks(is_probe),
        "passive": count_blocks(~is_probe),
    }
    has_both_sides = expr("active > 0 AND passive > 0")
    sized_groups = add_group_aggregates(
        settle(groups.distinct()), ["group"], block_counts, "node", has_both_sides
    )
    n_active = col("active")
    n_passive = col("passive")
    block = when(is_probe, pmod(node_hash, n_active)).otherwise(
        n_active + pmod(node_hash, n_passive)
    )
    partner_blocks = sequence(
        lit(0), when(is_probe, n_active + n_passive).otherwise(n_active) - 1
    )
    block_pairs = sized_groups.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_assignments = block_pairs.filter("block != partner").select(
        xxhash64("group", least("block", "partner"), greatest("block", "partner")),
        "node",
        "component",
        col("block") < col("partner"),
    )
    tile_assignments = settle(
        tile_assignments.toDF("tile", "node", "component", "probing")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(config, tile)

    tiles = salted_join(tile_assignments, texts, "node", col("tile")).groupBy("tile")
    return settle(tiles.applyInArrow(find_edges, "a binary, b binary"))


def _sketch_texts(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = config.bags(texts)
    sizes = np.diff(bags.bounds)
    signatures = minhash_signatures(bags, config.bands * config.band_rows)[sizes > 0]
    offsets = np.append(0, np.cumsum(sizes > 0)) * config.bands
    buckets = pa.ListArray.from_arrays(
        offsets, band_hashes(signatures, config.band_rows)
    )
    columns = {
        "cost": sizes + _PER_TEXT_OVERHEAD,
        "weight": bags.totals(),
        "buckets": buckets,
    }
    return pa.record_batch(columns).to_struct_array()


def _shingle_rows(
    config: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct shingle in each batch slice, with a node that contains it.

    The weight is 0 if several nodes contain the shingle. The node key is split into two integers so
    that Spark can aggregate it without sorting.
    """
    for batch in split_batches(batches):
        bags = config.bags(batch["text"])
        shingles, first_indices, counts = np.unique(
            bags.elements, return_index=True, return_counts=True
        )
        key_halves = np.frombuffer(b"".join(batch["node"].to_pylist()), ">i8").astype(
            np.int64
        )
        high, low = key_halves.reshape(-1, 2)[bags.owners[first_indices]].T
        weight = bags.weights[first_indices] * (counts == 1)
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "high": high,
                "low": low,
                "weight": weight,
            }
        )


def _find_tile_edges(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare each probing text with all later texts and return the edges that merge components."""
    tile = tile.sort_by([("probing", "descending")])
    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.indices.to_numpy().copy()
    bags = config.bags(tile["text"].combine_chunks())
    vocabulary, shingle_ids = np.unique(bags.elements, return_inverse=True)
    totals = bags.totals()
    probe_weights = np.zeros(len(vocabulary))
    edges = []
    for probe in np.flatnonzero(tile["probing"].to_numpy()[:-1]):
        other_labels = labels[probe + 1 :]
        if (other_labels == labels[probe]).all():
            continue
        probe_slice = slice(*bags.bounds[probe : probe + 2])
        probe_end = bags.bounds[probe + 1]
        probe_weights[shingle_ids[probe_slice]] = bags.weights[probe_slice]
        overlaps = np.minimum(
            probe_weights[shingle_ids[probe_end:]], bags.weights[probe_end:]
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        intersection = np.add.reduceat(
            overlaps, bags.bounds[probe + 1 : -1] - probe_end
        )
        jaccard = intersection / (totals[probe] + totals[probe + 1 :] - intersection)
        is_match = (jaccard >= config.threshold - _TOLERANCE) & (
            other_labels != labels[probe]
        )
        for label in np.unique(other_labels[is_match]):
            edges.append((labels[probe], label))
            labels[labels == label] = labels[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"a": components.dictionary.take(src), "b": components.dictionary.take(dst)}
    )
