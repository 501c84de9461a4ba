"""Incremental ingestion of incident files and maintenance of the yearly trend.

The stream reads file notifications (``object_key`` and ``size_bytes``) rather than the bucket
itself. Object stores can emit these notifications, which avoids a full listing for every batch.
For buckets that do not, ``enqueue_new_files`` generates them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from havenmart.operators.reports import merge_yearly_trends, yearly_trend
from havenmart.operators.staging import filter_dated_incidents, stage_attacks
from havenmart.plans.ingest import validate_incident_files
from havenmart.sources.files import LISTING_SCHEMA
from havenmart.sources.incident_files import is_incident_file, list_incident_files
from havenmart.sources.locations import PathLike, resolve_location
from havenmart.sources.store import TableStore
from havenmart.streaming.feeds import start_merge_stream

LOADED_FILES = "live_incident_files"
LIVE_INCIDENTS = "live_raw_incidents"
LIVE_REJECTED = "live_rejected_incidents"
LIVE_TREND = "live_yearly_trend"


def enqueue_new_files(spark: SparkSession, lake: PathLike, feed: PathLike) -> None:
    """Append a notification to the ``feed`` folder for each incident file not yet enqueued."""
    feed = resolve_location(spark, feed)
    feed.make_folder()
    enqueued_df = spark.read.schema(LISTING_SCHEMA).parquet(feed.glob)
    new_files_df = list_incident_files(spark, lake).join(
        enqueued_df, "object_key", "left_anti"
    )
    new_files_df.write.mode("append").parquet(feed.uri)


def follow_incident_files(
    store: TableStore,
    notifications: DataFrame,
    checkpoint: PathLike,
    every: str | None = None,
    *,
    lake: PathLike,
) -> StreamingQuery:
    """Load each enqueued file from ``lake`` exactly once, ignoring duplicate notifications."""
    return start_merge_stream(
        notifications, partial(_load_new_files, store, lake), checkpoint, every
    )


def read_live_trend(store: TableStore) -> DataFrame:
    """Return yearly totals of incidents, deaths and wounded for the files loaded so far."""
    schema = (
        "year bigint, total_attacks bigint, total_killed double, total_wounded double"
    )
    return store.read(LIVE_TREND, or_empty=schema)


def _load_new_files(
    store: TableStore, lake: PathLike, notifications: DataFrame
) -> None:
    new_files_df = (
        notifications.filter(is_incident_file())
        .groupBy("object_key")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .join(
            store.read(LOADED_FILES, or_empty=LISTING_SCHEMA), "object_key", "left_anti"
        )
    )
    listing = store.write(LOADED_FILES, new_files_df)
    accepted, rejected = validate_incident_files(store, store.open(listing), lake)
    delta_df = yearly_trend(filter_dated_incidents(stage_attacks(store.open(accepted))))
    trend_df = merge_yearly_trends(
        store.read(LIVE_TREND, or_empty=delta_df.schema), delta_df
    )
    store.publish(
        replace={LIVE_TREND: store.write(LIVE_TREND, trend_df)},
        append={
            LOADED_FILES: listing,
            LIVE_INCIDENTS: accepted,
            LIVE_REJECTED: rejected,
        },
    )
