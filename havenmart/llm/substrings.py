"""Remove long repeated passages using suffix automata built over shards of the reference text.

The corpus is matched against itself, so running every document through every shard would be
quadratic. Instead, each window of words gets a content-based partition key (``route``): its
minimizer, or minimum k-gram hash. All text for a given route is placed in the same shard:

1. Documents are split into segments (``stretch``) of consecutive windows with the same route. A
   route that occurs only once cannot contain a repeat, which prunes most of the corpus without
   shuffling any text.
2. The remaining segments are deduplicated, keeping their occurrence counts, to form the reference.
   It is split into shards of bounded size, and executors build an automaton of each shard's repeats.
3. Text is run through the automaton for its route. The matching statistics give the maximal
   repeated spans, and those that reach the minimum length are removed.

If the reference is within the broadcast limit, the automata are broadcast and documents are matched
without a shuffle. Otherwise, each distinct segment is matched in the partition that built its
automaton, and its spans are joined back to every occurrence. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    struct,
)

from havenmart.llm.automaton import SuffixAutomaton, build_automaton, find_long_matches
from havenmart.llm.frames import (
    total_span_length,
    document_key,
    salted_join,
    settle,
    merge_spans,
    text_or_empty,
)
from havenmart.llm.words import (
    VERBATIM_TABLE,
    TokenizedTexts,
    map_slices,
    expand_counts,
    gram_hashes,
    range_hashes,
    run_starts,
    split_batches,
    window_minima,
)
from havenmart.operators.groups import add_group_aggregates

MIN_WORDS = 35

# Segments and chunks are identified by their route and the hash of their words.
_SEGMENT_ID_TYPE = "struct<route bigint, digest bigint>"
_SPANS_TYPE = "array<struct<start int, end int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_AUTOMATON_SCHEMA = (
    "routes array<bigint>, longest array<int>, link array<int>, first array<int>, "
    "symbols array<bigint>, targets array<int>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Memory limits for sharding and broadcasting. None of them affect results.

    A shard ends at the first route boundary after it reaches ``shard_words``. A skewed route, with
    more than ``route_stretches`` distinct segments, is split into individual windows, each routed
    by its own hash. Automata use at most 60 bytes per word and are broadcast if the reference has
    at most ``broadcast_words`` words.
    """

    shard_words: int = 50_000
    route_stretches: int = 500
    broadcast_words: int = 2_000_000


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document or across duplicate rows, and
    repeats are always detected on the original input. Words are split on ASCII whitespace and
    compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans``,
    and the remaining ``text`` with its original whitespace.
    """
    keyed_docs = docs.select(
        "doc_id", document_key(col("doc_id"), col("text")).alias("key"), text_or_empty()
    ).toDF("doc_id", "key", "text")
    segments = _find_candidate_segments(keyed_docs, min_words)
    chunks = _build_reference_chunks(keyed_docs, segments, min_words, sharding)
    reference = (
        chunks.groupBy("piece", "size", "text")
        .agg(F.sum("copies").alias("copies"))
        .repartition("piece.route")
        .sortWithinPartitions("piece.route")
    )
    if (chunks.agg(F.sum(col("size") + 1)).first()[0] or 0) <= sharding.broadcast_words:
        matched = _match_by_broadcast(keyed_docs, reference, min_words, sharding)
    else:
        spans = _match_by_shard(segments, chunks, reference, min_words, sharding)
        matched = keyed_docs.join(spans, "key", "left")
    merged_spans = merge_spans(coalesce("spans", array())).alias("spans")
    docs_with_spans = matched.select("doc_id", merged_spans, "text")
    cleaned = docs_with_spans.mapInArrow(
        _remove_spans, f"{docs_with_spans.schema.toDDL()}, n_words bigint"
    )
    n_removed = total_span_length(col("spans")).alias("n_removed")
    return cleaned.select("doc_id", "n_words", n_removed, "spans", "text")


def _find_candidate_segments(keyed_docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``key``, ``start``, ``size`` and id (``stretch``) for segments with a repeated route."""

    @arrow_udf("array<struct<start int, size int, route bigint, digest bigint>>")
    def segment_texts(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_split_segments, min_words), texts)

    segments = settle(
        keyed_docs.select("key", segment_texts("text").alias("cut"))
    ).select("key", inline("cut"))
    candidates = add_group_aggregates(
        segments, ["route"], {"n": count("*")}, "key", col("n") > 1
    )
    segment_id = struct("route", "digest").alias("stretch")
    return settle(candidates.select("key", "start", "size", segment_id))


def _build_reference_chunks(
    keyed_docs: DataFrame, segments: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Extract the ``text`` of each distinct segment as chunks, identified by ``piece``.

    A segment yields a single chunk, or one chunk per window if its route is skewed.
    """
    distinct_segments = segments.groupBy("stretch.route", "stretch.digest").agg(
        count("*").alias("copies"),
        F.min(struct("key", "start", "size")).alias("example"),
    )
    skew_agg = {"crowded": count("*") > sharding.route_stretches}
    segment_info = struct(
        "route", "digest", "copies", "crowded", "example.start", "example.size"
    )
    segments_by_doc = (
        add_group_aggregates(settle(distinct_segments), ["route"], skew_agg, "digest")
        .groupBy("example.key")
        .agg(collect_list(segment_info).alias("wanted"))
    )
    schema = f"stretch {_SEGMENT_ID_TYPE}, offset int, piece {_SEGMENT_ID_TYPE}, size int, text string, copies bigint"
    source_docs = (
        keyed_docs.dropDuplicates(["key"])
        .join(settle(segments_by_doc), "key")
        .select("text", "wanted")
    )
    return settle(source_docs.mapInArrow(partial(_extract_chunks, min_words), schema))


def _match_by_broadcast(
    keyed_docs: DataFrame,
    reference: DataFrame,
    min_words: int,
    sharding: ShardingConfig,
) -> DataFrame:
    automata_table = reference.mapInArrow(
        partial(_export_automata, sharding), _AUTOMATON_SCHEMA
    ).toArrow()
    routes = pc.list_flatten(automata_table["routes"]).to_numpy().view(np.uint64)
    order = np.argsort(routes)
    route_index = (
        routes[order],
        pc.list_parent_indices(automata_table["routes"]).to_numpy()[order],
    )
    automaton_arrays = [
        {
            name: automata_table[name][shard].values.to_numpy()
            for name in SuffixAutomaton._fields
        }
        for shard in range(len(automata_table))
    ]
    broadcast_index = keyed_docs.sparkSession.sparkContext.broadcast(
        (*route_index, automaton_arrays)
    )

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        routes, shard_ids, arrays = broadcast_index.value
        automata = [
            SuffixAutomaton(**fields | {"symbols": fields["symbols"].view(np.uint64)})
            for fields in arrays
        ]
        return map_slices(
            partial(_match_documents, min_words, routes, shard_ids, automata), texts
        )

    return keyed_docs.withColumn("spans", find_spans("text"))


def _match_by_shard(
    segments: DataFrame,
    chunks: DataFrame,
    reference: DataFrame,
    min_words: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the ``spans`` for each ``key``, rolled up from chunks to segments to documents."""

    def aggregate_spans(df: DataFrame, group_col: str, offset_col: str) -> DataFrame:
        shifted_span = struct(
            *((col(name) + col(offset_col)).alias(name) for name in ("start", "end"))
        )
        grouped_spans = df.select(group_col, offset_col, inline("spans")).groupBy(
            group_col
        )
        return settle(
            grouped_spans.agg(merge_spans(collect_set(shifted_span)).alias("spans"))
        )

    match_partition = partial(_match_chunks, min_words, sharding)
    chunk_spans = reference.mapInArrow(
        match_partition, f"piece {_SEGMENT_ID_TYPE}, spans {_SPANS_TYPE}"
    )
    chunk_offsets = chunks.select("stretch", "offset", "piece")
    matched_chunks = salted_join(chunk_offsets, chunk_spans, "piece", col("stretch"))
    segment_spans = aggregate_spans(matched_chunks, "stretch", "offset")
    occurrences = segments.select("key", col("start").alias("offset"), "stretch")
    return aggregate_spans(
        salted_join(occurrences, segment_spans, "stretch", col("key")), "key", "offset"
    )


def _window_minimizers(
    words: TokenizedTexts, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each window's start index, and the position and hash of its minimizer."""
    gram_size = min_words // 4 + 1
    kgram_hashes = gram_hashes(hashes, gram_size)
    window_starts = words.window_starts(min_words)
    minimizer_positions = window_minima(kgram_hashes, min_words - gram_size + 1)[
        window_starts
    ]
    return window_starts, minimizer_positions, kgram_hashes[minimizer_positions]


def _segment_id_columns(
    routes: np.ndarray, digests: np.ndarray
) -> dict[str, np.ndarray]:
    return {"route": routes.view(np.int64), "digest": digests.view(np.int64)}


def _split_segments(min_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts, VERBATIM_TABLE)
    hashes = words.hashes()
    window_starts, minimizer_positions, routes = _window_minimizers(
        words, hashes, min_words
    )
    runs = run_starts(minimizer_positions)
    batch_starts = window_starts[runs]
    sizes = np.diff(runs, append=len(window_starts)) + min_words - 1
    offsets = np.searchsorted(batch_starts, words.bounds)
    relative_starts = batch_starts - np.repeat(words.bounds[:-1], np.diff(offsets))
    position_columns = {
        "start": relative_starts.astype(np.int32),
        "size": sizes.astype(np.int32),
    }
    id_columns = _segment_id_columns(
        routes[runs], range_hashes(hashes, batch_starts, batch_starts + sizes)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.record_batch(position_columns | id_columns).to_struct_array()
    )


def _extract_chunks(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"], VERBATIM_TABLE)
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        route, digest, copies, is_skewed, start, size = map(
            np.asarray, segments.columns
        )
        start = start + np.repeat(words.bounds[:-1], batch["wanted"].value_lengths())
        segment_idx, offset = expand_counts(
            np.where(is_skewed, size - min_words + 1, 1)
        )
        chunk_start = start[segment_idx] + offset
        size = np.where(is_skewed, min_words, size)[segment_idx]
        chunk_hash = range_hashes(words.hashes(), chunk_start, chunk_start + size).view(
            np.int64
        )
        chunk_id = _segment_id_columns(
            np.where(is_skewed[segment_idx], chunk_hash, route[segment_idx]), chunk_hash
        )
        yield pa.record_batch(
            {
                "stretch": pa.record_batch(
                    _segment_id_columns(route[segment_idx], digest[segment_idx])
                ).to_struct_array(),
                "offset": offset.astype(np.int32),
                "piece": pa.record_batch(chunk_id).to_struct_array(),
                "size": size.astype(np.int32),
                "text": words.passages(chunk_start, chunk_start + size),
                "copies": copies[segment_idx],
            }
        )


def _iter_shards(
    sharding: ShardingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group chunks that are sorted by route into shards, never splitting a route across shards."""
    buffered, n_words, last_route = [], 0, None
    for batch in batches:
        start = 0
        routes = batch["piece"].field("route").to_numpy().tolist()
        for row, (route, size) in enumerate(
            zip(routes, batch["size"].to_numpy().tolist())
        ):
            if n_words >= sharding.shard_words and route != last_route:
                yield pa.concat_batches([*buffered, batch[start:row]])
                buffered, n_words, start = [], 0, row
            n_words, last_route = n_words + size, route
        buffered.append(batch[start:])
    if n_words:
        yield pa.concat_batches(buffered)


def _build_shard_index(
    shard: pa.RecordBatch,
) -> tuple[SuffixAutomaton, list[list[int]]]:
    """Build a shard's suffix automaton and return it with the word hashes of each chunk."""
    words = TokenizedTexts.of(shard["text"], VERBATIM_TABLE)
    hashes = words.hashes().tolist()
    bounds = words.bounds.tolist()
    passages = [hashes[start:stop] for start, stop in zip(bounds, bounds[1:])]
    return build_automaton(zip(passages, shard["copies"].to_numpy().tolist())), passages


def _export_automata(
    sharding: ShardingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(sharding, batches):
        automaton, _ = _build_shard_index(shard)
        arrays = {
            "routes": np.unique(shard["piece"].field("route"))
        } | automaton._asdict()
        arrays["symbols"] = automaton.symbols.view(np.int64)
        yield pa.record_batch({name: [values] for name, values in arrays.items()})


def _match_chunks(
    min_words: int, sharding: ShardingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(sharding, batches):
        automaton, passages = _build_shard_index(shard)
        spans = [
            find_long_matches(automaton, passage, min_words) for passage in passages
        ]
        matches = pa.record_batch(
            {"piece": shard["piece"], "spans": pa.array(spans, _ARROW_SPANS_TYPE)}
        )
        yield matches.filter(list(map(bool, spans)))


def _match_documents(
    min_words: int,
    routes: np.ndarray,
    shard_ids: np.ndarray,
    automata: list[SuffixAutomaton],
    texts: pa.Array,
) -> pa.Array:
    def lookup_shards(query_routes: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(routes, query_routes) % len(routes)
        return np.where(routes[idx] == query_routes, shard_ids[idx], -1)

    spans = [[] for _ in range(len(texts))]
    if automata:
        words = TokenizedTexts.of(texts, VERBATIM_TABLE)
        hashes = words.hashes()
        doc_indices = words.owners()
        window_starts, _, minimizer_hashes = _window_minimizers(
            words, hashes, min_words
        )
        window_hashes = range_hashes(hashes, window_starts, window_starts + min_words)
        window_shards = np.maximum(
            lookup_shards(minimizer_hashes), lookup_shards(window_hashes)
        )
        runs = run_starts(window_shards, doc_indices[window_starts])
        for run, length in zip(runs, np.diff(runs, append=len(window_starts))):
            if window_shards[run] >= 0:
                start = window_starts[run]
                doc_idx = doc_indices[window_starts[run]]
                passage = hashes[start : start + length + min_words - 1].tolist()
                offset = int(start - words.bounds[doc_idx])
                spans[doc_idx] += find_long_matches(
                    automata[window_shards[run]], passage, min_words, offset
                )
    return pa.array(spans, _ARROW_SPANS_TYPE)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span and its trailing whitespace from the text, and add an ``n_words`` column."""
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"], VERBATIM_TABLE)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(batch["spans"].value_lengths()):
            word_starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.origins[row]
            )
            byte_offsets = np.append(word_starts, len(texts[row]))
            starts, ends = (
                byte_offsets[np.asarray(idx)]
                for idx in batch["spans"][row].values.flatten()
            )
            texts[row] = b"".join(
                texts[row][lo:hi] for lo, hi in zip([0, *ends], [*starts, None])
            )
        cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
        cleaned_batch = batch.drop_columns("text").append_column("text", cleaned_texts)
        yield cleaned_batch.append_column("n_words", pa.array(words.counts()))
