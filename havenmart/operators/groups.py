"""Skew-tolerant aggregations and joins for data in which one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, max_by, struct, xxhash64

# The salts present in a group are tracked in a 64-bit bitmask. If 1/64 of a group is still too
# large for one task, adaptive query execution splits it further.
_SALT_BUCKETS = 64
_EXPLODE_SALTS_EXPR = f"explode(sequence(0, {_SALT_BUCKETS - 1}))"
# Broadcast threshold: this many narrow rows take up a few tens of megabytes.
BROADCAST_ROWS = 500_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version_columns`` for each key. Nulls sort lowest.

    Uses an aggregation so that each task drops a hot key's superseded rows before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*version_columns)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, treating null keys as equal.

    A window would move each group into a single task. Instead, rows are salted by the column
    ``spread_by``, and a group's aggregates are replicated only to the salts present in it.
    ``having`` filters the groups whose rows are kept. ``df`` is scanned twice.
    """
    salted = _add_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
    )
    if having is not None:
        groups = groups.filter(having)
    # The hash comes first because a sort-merge join sorts a number far faster than a struct.
    join_keys = {"_hash": xxhash64("_salt", *keys), "_group": struct("_salt", *keys)}
    replicated_groups = (
        groups.withColumn("_salt", expr(_EXPLODE_SALTS_EXPR))
        .filter("bit_get(_salts, _salt) = 1")
        .withColumns(join_keys)
        .select(*join_keys, *aggregates)
    )
    return (
        salted.withColumns(join_keys)
        .join(replicated_groups, list(join_keys))
        .drop("_salt", *join_keys)
    )


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table that has one row per key.

    The lookup is counted first. A small one is broadcast to avoid shuffling ``df``; a large one
    uses a salted join, with ``df`` salted by the column ``spread_by``.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), list(keys), "left")
    replicated_lookup = lookup.withColumn("_salt", expr(_EXPLODE_SALTS_EXPR))
    return (
        _add_salt(df, spread_by)
        .join(replicated_lookup, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def bloom_semi_join(df: DataFrame, included_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``included_keys``, without shuffling most other rows.

    Rows are prefiltered with a Bloom filter of at most ``BROADCAST_ROWS`` 64-bit words, so it can
    be broadcast for any number of keys. The false positive rate is about 1% at a million keys.
    """
    bloom_filter, might_contain = _build_bloom_filter(included_keys, key)
    return df.join(bloom_filter, might_contain, "left_semi").join(
        included_keys, key, "left_semi"
    )


def bloom_anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``excluded_keys``, shuffling few of them.

    Uses the same Bloom filter as ``bloom_semi_join``. Rows that miss the filter are always kept,
    so only possible matches go through an exact join. ``df`` is scanned twice.
    """
    # Cast to the same type, because equal numbers of different types hash differently.
    cast_keys = excluded_keys.select(
        col(key).try_cast(df.schema[key].dataType).alias(key)
    )
    bloom_filter, might_contain = _build_bloom_filter(cast_keys, key)
    false_positives = df.join(bloom_filter, might_contain, "left_semi").join(
        cast_keys.distinct(), key, "left_anti"
    )
    return df.join(bloom_filter, might_contain, "left_anti").unionByName(
        false_positives
    )


def salted_anti_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``lookup``, excluding rows with a null key.

    Rows are salted by the column ``spread_by``, and each distinct key and salt pair is looked up
    once, however many rows share it. ``df`` is scanned twice, and ``lookup`` is not replicated.
    """
    salted = _add_salt(df, spread_by)
    unmatched_keys = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys), "left_anti")
    )
    return salted.join(unmatched_keys, [*keys, "_salt"], "left_semi").drop("_salt")


def _build_bloom_filter(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter on ``key`` and the join condition that tests membership."""
    hash_sql = f"xxhash64(`{key}`)"
    word_index = expr(f"pmod({hash_sql} >> 12, {BROADCAST_ROWS})")
    bitmask = expr(
        f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return broadcast(bloom_filter), might_contain


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64(`{spread_by}`), {_SALT_BUCKETS}))")
    )
