"""Entry points for the streaming queries, each backfilled from an input table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from havenmart.plans.audit import read_audit_log
from havenmart.plans.register import LIVE_MART, IncidentRegister
from havenmart.queries.common import (
    landed_lake,
    create_scratch_location,
    create_scratch_store,
    read_raw_tables,
)
from havenmart.sources.incident_files import list_incident_files
from havenmart.sources.inputs import read_input
from havenmart.sources.store import TableStore
from havenmart.streaming.feeds import replay_as_feed
from havenmart.streaming.incident_files import follow_incident_files, read_live_trend
from havenmart.streaming.outcomes import (
    follow_audit_log,
    follow_failures,
    read_failure_windows,
)
from havenmart.streaming.prices import follow_replies, read_live_prices
from havenmart.streaming.updates import follow_updates


def _backfill(
    start_query: Callable[..., StreamingQuery], source_df: DataFrame, store: TableStore
) -> TableStore:
    """Replay all of ``source_df`` through a streaming query and return the updated store."""
    scratch_dir = create_scratch_location(store.spark, "stream")
    start_query(
        store,
        replay_as_feed(source_df, scratch_dir / "feed"),
        scratch_dir / "checkpoint",
    ).awaitTermination()
    return store


def stream_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket's incident files in micro-batches and return the yearly trend."""
    lake = landed_lake(spark, data_dir)
    start_query = partial(follow_incident_files, lake=lake)
    return read_live_trend(
        _backfill(
            start_query, list_incident_files(spark, lake), create_scratch_store(spark)
        )
    )


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed and return the latest version of each non-withdrawn incident."""
    updates_df = read_input(spark, data_dir, "incident_updates")
    return IncidentRegister(
        _backfill(follow_updates, updates_df, create_scratch_store(spark))
    ).read()


def stream_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incident register, stream updates into it, and return the investment signals."""
    store = create_scratch_store(spark)
    IncidentRegister(store).load(*read_raw_tables(spark, data_dir))
    _backfill(follow_updates, read_input(spark, data_dir, "incident_updates"), store)
    return store.read(LIVE_MART).drop("total_killed")


def stream_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all price API responses and return the yearly mean prices."""
    responses_df = read_input(spark, data_dir, "price_responses")
    return read_live_prices(
        _backfill(follow_replies, responses_df, create_scratch_store(spark))
    )


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all task outcomes and return the resulting audit log."""
    outcomes_df = read_input(spark, data_dir, "task_outcomes")
    return read_audit_log(
        _backfill(follow_audit_log, outcomes_df, create_scratch_store(spark))
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attempt and failure counts per task, flagging high failure rates."""
    outcomes_df = read_input(spark, data_dir, "task_outcomes")
    return read_failure_windows(
        _backfill(follow_failures, outcomes_df, create_scratch_store(spark))
    )
