"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window.
Two texts that share a full window of words select the same k-gram from it, so joining on the
fingerprints finds every such span. Each candidate match is then extended word by word in both
directions, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    octet_length,
    reverse,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from havenmart.llm.frames import (
    total_span_length,
    document_key,
    nest_rows,
    broadcast_or_salted_join,
    merge_spans,
)
from havenmart.llm.words import (
    CASE_FOLD_TABLE,
    TokenizedTexts,
    map_slices,
    gram_hashes,
    run_starts,
    split_batches,
    window_minima,
)
from havenmart.operators.groups import BROADCAST_ROWS
from havenmart.runtime import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Bitmap filter size: this many bits per benchmark fingerprint, capped at 16 MB in total.
_BITS_PER_FINGERPRINT = 1 << 12
_MAX_BITMAP_BITS = 1 << 27

_CONTEXT_SCHEMA = "hash bigint, before string, after string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Report how much of each document overlaps with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z case-folded.
    A word matches if it is part of a sequence equal to ``window`` consecutive words of an item, or
    to an entire shorter item. Returns ``n_words``, ``n_hit``, the matched word ``spans``, the sorted
    ``item_ids``, and ``contaminated``, which is true if there is a match and at least
    ``threshold_percent`` percent of the words match.

    Items without words never match. An item with a null id can match but is omitted from
    ``item_ids``, and duplicate ids are listed once.
    """
    scanned, matches = _scan(docs, benchmark, window, broadcast_rows)
    row_weight = 1 + size("spans") + size("item_ids")
    joined = broadcast_or_salted_join(
        scanned.drop("seeds"),
        matches,
        "key",
        col("key"),
        "left",
        row_weight,
        broadcast_rows,
    )
    filled = joined.withColumns(
        {c: coalesce(c, array()) for c in ("spans", "item_ids")}
    )
    return filled.select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
        _is_contaminated(col("n_words"), threshold_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    _, matches = _scan(docs, benchmark, window, broadcast_rows)
    flagged_keys = matches.filter(
        _is_contaminated(col("of_words"), threshold_percent)
    ).select("key")
    keyed = nest_rows(docs).withColumn(
        "key", document_key(col("row.doc_id"), col("row.text"))
    )
    clean_df = broadcast_or_salted_join(
        keyed, flagged_keys, "key", col("key"), "left_anti", None, broadcast_rows
    )
    return clean_df.select("row.*")


def _is_contaminated(n_words: Column, threshold_percent: int) -> Column:
    return (size("spans") > 0) & (
        100 * total_span_length(col("spans")) >= threshold_percent * n_words
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, and the ``spans`` and ``item_ids`` of each matched ``key``."""
    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.schema[0].dataType.simpleString()}, needed int, {_CONTEXT_SCHEMA}"
    item_fingerprints = materialize(
        items.mapInArrow(partial(_item_fingerprints, window), schema).distinct()
    )
    counts_by_length = dict(item_fingerprints.groupBy("needed").count().collect())
    widths = sorted(
        {_winnow_width(match_length, window) for match_length in counts_by_length}
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints, sum(counts_by_length.values()))
    )

    @arrow_udf(
        f"struct<n_words bigint, seeds array<struct<position bigint, {_CONTEXT_SCHEMA}>>>"
    )
    def probe_bitmap(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_document_fingerprints, window, widths, bitmap.value), texts
        )

    key = document_key(col("doc_id"), col("text")).alias("key")
    probed = docs.select("doc_id", key, probe_bitmap("text").alias("probed"))
    scanned = materialize(probed.select("doc_id", "key", "probed.*"))
    seeds = scanned.select("key", col("n_words").alias("of_words"), inline("seeds"))
    row_weight = 1 + (octet_length("before") + octet_length("after")) / 32
    seeds = seeds.withColumnsRenamed({"before": "own_before", "after": "own_after"})
    candidates = broadcast_or_salted_join(
        seeds,
        item_fingerprints,
        "hash",
        col("key"),
        "inner",
        row_weight,
        broadcast_rows,
    )
    matches = _extend_matches(candidates).groupBy("key", "of_words")
    matches = matches.agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned, materialize(matches.withColumn("spans", merge_spans(col("spans"))))


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each fingerprint match in both directions; keep spans of at least ``needed`` words."""

    def count_matching_words(side: str, order_fn) -> Column:
        doc_words, item_words = (
            order_fn(array_remove(split(c, " "), "")) for c in (f"own_{side}", side)
        )
        is_equal = zip_with(doc_words, item_words, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(is_equal, False), False) - 1

    return candidates.withColumns(
        {
            "start": col("position") - count_matching_words("before", reverse),
            "end": col("position") + count_matching_words("after", lambda words: words),
        }
    ).filter(col("end") - col("start") >= col("needed"))


def _build_bitmap_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints to prune most document fingerprints before the join.

    A very large benchmark saturates the bitmap, which adds false positives but no false negatives.
    """
    num_bits = min(
        _MAX_BITMAP_BITS, _BITS_PER_FINGERPRINT << num_fingerprints.bit_length()
    )
    cells = (
        item_fingerprints.selectExpr(f"hash & {num_bits - 1} AS bit")
        .groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _winnow_width(match_length: int, window: int) -> int:
    """Return the winnowing width for ``match_length`` words; short items use powers of two."""
    return window if match_length == window else 1 << (match_length.bit_length() - 1)


def _winnow(
    words: TokenizedTexts, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of the k-gram selected in each ``width``-word window."""
    gram_size = width // 2 + 1
    grams = gram_hashes(hashes, gram_size)
    positions = window_minima(grams, width - gram_size + 1)[words.window_starts(width)]
    positions = positions[run_starts(positions)]
    return positions, grams[positions].view(np.int64)


def _extract_context(
    words: TokenizedTexts, positions: np.ndarray, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return each fingerprint's text index, hash and the context words within a window of it."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    start = np.maximum(positions - window + 1, words.bounds[text_indices])
    stop = np.minimum(positions + window, words.bounds[text_indices + 1])
    context = {
        "before": words.passages(start, positions),
        "after": words.passages(positions, stop),
    }
    return text_indices, {"hash": pa.array(hashes)} | context


def _item_fingerprints(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"], CASE_FOLD_TABLE)
        hashes, match_lengths = words.hashes(), np.minimum(
            words.counts(), window
        ).astype(np.int32)
        widths = np.array(
            [n and _winnow_width(n, window) for n in match_lengths.tolist()]
        )[words.owners()]
        for width in np.unique(widths).tolist():
            positions, grams = _winnow(words, hashes, width)
            has_width = widths[positions] == width
            text_indices, columns = _extract_context(
                words, positions[has_width], grams[has_width], window
            )
            item_columns = {
                "item_id": batch["item_id"].take(text_indices),
                "needed": match_lengths[text_indices],
            }
            yield pa.record_batch(item_columns | columns)


def _document_fingerprints(
    window: int, widths: Sequence[int], bitmap: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts.of(texts, CASE_FOLD_TABLE)
    hashes = words.hashes()
    candidates = [np.zeros((2, 0), np.int64)]
    for width in widths:
        positions, grams = _winnow(words, hashes, width)
        in_bitmap = (bitmap[(grams >> 6) & (len(bitmap) - 1)] >> (grams & 63)) & 1 == 1
        candidates.append(np.stack([positions[in_bitmap], grams[in_bitmap]]))
    positions, grams = np.hstack(candidates)
    order = np.argsort(positions)
    text_indices, columns = _extract_context(
        words, positions[order], grams[order], window
    )
    seeds = pa.record_batch(
        {"position": positions[order] - words.bounds[text_indices]} | columns
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    seeds_per_text = pa.ListArray.from_arrays(offsets, seeds.to_struct_array())
    return pa.record_batch(
        {"n_words": words.counts(), "seeds": seeds_per_text}
    ).to_struct_array()
