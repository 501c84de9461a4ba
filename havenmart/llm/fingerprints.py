"""Document fingerprinting by winnowing, implemented with built-in column expressions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). The hash selected from a window depends only on that window's words, so two texts that share
``gram_size + window - 1`` consecutive words also share a hash, whose positions locate the match.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from havenmart.llm.frames import bind_once

GRAM_WORDS = 4
WINDOW_GRAMS = 8

_WORD_SEPARATOR = r"[^\p{L}\p{N}\p{M}]+"
_LOW_32_MASK = (1 << 32) - 1


def fingerprint_documents(
    docs: DataFrame, gram_size: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Compute each document's ``fingerprint`` in a single scan with no shuffle."""
    return docs.select(
        "doc_id", fingerprint(col("text"), gram_size, window).alias("fingerprint")
    )


def fingerprint(
    text: Column, gram_size: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> Column:
    """Return an array of (position, hash) with the minimum hash of every ``window`` k-grams.

    Words are lowercased runs of letters and digits, and positions are zero-based word offsets. A
    text too short for a full k-gram or window uses a single shorter one. Null text and text without
    words produce an empty array.
    """
    return winnow(gram_hashes(text, gram_size), window)


def gram_hashes(text: Column, gram_size: int = GRAM_WORDS) -> Column:
    """Compute the Karp-Rabin hash of every ``gram_size`` consecutive words, mixed with xxhash64.

    ``transform`` cannot carry state between elements, so each hash is computed in closed form.
    """
    if not 1 <= gram_size <= 8:
        raise ValueError("a gram has 1 to 8 words")
    # Use the largest odd base for which a polynomial of 32-bit word hashes cannot overflow.
    base = int(2 ** (30 / max(gram_size - 1, 1))) - 1 | 1

    def hash_grams(tokens: Column) -> Column:
        def hash_gram(first_token: Column, i: Column) -> Column:
            terms = [
                first_token,
                *(get(tokens, i + offset) for offset in range(1, gram_size)),
            ]
            return xxhash64(
                reduce(add, (t * base**p for p, t in enumerate(reversed(terms))))
            )

        num_words = size(tokens) - (gram_size - 1)
        num_grams = greatest(num_words - (gram_size - 1), least(num_words, lit(1)))
        return transform(F.slice(tokens, 1, num_grams), hash_gram)

    words = array_remove(split(lower(coalesce(text, lit(""))), _WORD_SEPARATOR), "")
    tokens = transform(words, lambda word: shiftright(xxhash64(word), 32))
    return bind_once(
        concat(tokens, array_repeat(lit(0).cast("long"), gram_size - 1)), hash_grams
    )


def winnow(hashes: Column, window: int = WINDOW_GRAMS) -> Column:
    """Select the (position, hash) of each sliding window's minimum, taking the rightmost on ties.

    Hashes are compared on their upper 32 bits so that the lower 32 bits can encode the position.
    The minima are computed in log2(window) passes by doubling the window size.
    """
    if window < 1:
        raise ValueError("a window has at least one gram")

    def widen_window(keys: Column, step: int) -> Column:
        length = greatest(size(keys) - step, lit(1))
        return zip_with(
            F.slice(keys, 1, length), F.slice(keys, -length, length), _least
        )

    def select_minima(values: Column) -> Column:
        keys = transform(values, lambda value, i: value.bitwiseOR(_LOW_32_MASK) - i)
        width = 1
        while width < window:
            step = min(width, window - width)
            keys = bind_once(keys, lambda bound_keys: widen_window(bound_keys, step))
            width += step
        positions = transform(
            array_distinct(keys),
            lambda key: bitwise_not(key).bitwiseAND(_LOW_32_MASK).cast("int"),
        )
        return transform(
            positions,
            lambda pos: struct(pos.alias("position"), get(values, pos).alias("hash")),
        )

    return bind_once(hashes, select_minima)


def _least(a: Column, b: Column) -> Column:
    return least(a, b)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    a, b = left["hash"], right["hash"]
    similarity = try_divide(size(array_intersect(a, b)), size(array_union(a, b)))
    return coalesce(similarity, lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries with hexadecimal hashes."""
    formatted = transform(
        entries, lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"]))
    )
    return array_join(formatted, ",")
