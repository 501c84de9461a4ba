"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from havenmart.operators.groups import BROADCAST_ROWS
from havenmart.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of salt buckets per hot key; AQE splits any partitions that are still too large.
_NUM_SALTS = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_key(text: Column) -> Column:
    """Return the 16-byte MD5 hash of a text, treating null as an empty string."""
    return unhex(md5(coalesce(text, lit(""))))


def document_key(doc_id: Column, text: Column) -> Column:
    """Hash an id and its text into a 16-byte join key, so null or duplicate ids join correctly."""
    return text_key(concat_ws(":", doc_id.cast("string"), md5(text)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def nest_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that added columns cannot collide with them."""
    return df.select(struct("*").alias("row"))


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files immediately.

    The files are no longer needed but would otherwise stay on disk until the next garbage collection.
    """
    # Spark reads this config when a DataFrame is created.
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        df = df.select("*")
    return materialize(df)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup``, using salting to handle arbitrary skew on ``key``.

    Rows are salted by ``salt_by``, and each lookup row is replicated only to the salts that occur
    for its key. ``df`` is scanned twice, the second time only for its key and salt.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    row_weight: Column | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and ``salted_join`` otherwise.

    ``row_weight`` is the number of narrow rows that a wide row counts as against ``broadcast_rows``.
    Measuring ``lookup`` triggers an action, so it should be materialized.
    """
    lookup_size = (
        lookup.agg(F.sum(lit(1) if row_weight is None else row_weight)).first()[0] or 0
    )
    if lookup_size <= broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, salt_by, how)


def merge_spans(spans: Column) -> Column:
    """Sort an array of (start, end) ranges and merge those that overlap or are adjacent."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, a gap occurs exactly where a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    return bind_once(
        sort_array(spans["start"]),
        lambda starts: bind_once(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of (start, end) ranges."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
