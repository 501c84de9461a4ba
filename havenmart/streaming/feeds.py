"""Helpers for streaming from feeds, which are landing folders for incoming Parquet files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from havenmart.sources.files import list_files
from havenmart.sources.locations import PathLike, resolve_location
from havenmart.sources.store import Schema


def read_feed(
    spark: SparkSession, folder: PathLike, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a streaming DataFrame."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # Files copied in with an old modification time must still be read.
    reader = reader.option("maxFileAge", "36500d")
    return reader.schema(schema).parquet(resolve_location(spark, folder).glob)


def replay_as_feed(df: DataFrame, folder: PathLike, batches: int = 3) -> DataFrame:
    """Write ``df`` to ``folder`` and stream it in about ``batches`` micro-batches for backfills."""
    spark = df.sparkSession
    feed = resolve_location(spark, folder)
    partitioned_df = df.withColumn("part", monotonically_increasing_id() % batches)
    partitioned_df.write.partitionBy("part").parquet(feed.uri)
    n_files = (
        list_files(spark, feed).filter(col("object_key").endswith(".parquet")).count()
    )
    return read_feed(spark, feed, df.schema, max(1, math.ceil(n_files / batches)))


def start_merge_stream(
    feed: DataFrame,
    merge: Callable[[DataFrame], None],
    checkpoint: PathLike,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge``, which must be idempotent.

    With a trigger interval such as ``every="5 minutes"``, the query runs until stopped. Without
    one, it processes the available data and stops; a restart resumes from the checkpoint.
    """
    writer = feed.writeStream.foreachBatch(lambda batch_df, _: merge(batch_df))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=resolve_location(feed.sparkSession, checkpoint).uri
    )
