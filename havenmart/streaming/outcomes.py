"""Streaming jobs that process the task outcomes reported by installations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, to_date
from pyspark.sql.streaming import StreamingQuery

from havenmart.operators.outcomes import (
    to_audit_entries,
    failure_windows,
    get_distinct_attempts_with_day,
)
from havenmart.plans.audit import append_outcomes
from havenmart.sources.locations import PathLike
from havenmart.sources.store import TableStore
from havenmart.streaming.feeds import start_merge_stream

SEEN_ATTEMPTS = "failure_window_attempts"
FAILURE_WINDOWS = "failure_windows"


def follow_audit_log(
    store: TableStore,
    outcomes: DataFrame,
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Append every outcome to the audit log exactly once."""
    return start_merge_stream(
        outcomes, partial(append_outcomes, store), checkpoint, every
    )


def follow_failures(
    store: TableStore,
    outcomes: DataFrame,
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily attempts, failures and alerts. Late outcomes update their event-time day."""
    return start_merge_stream(
        outcomes, partial(_update_windows, store), checkpoint, every
    )


def read_failure_windows(store: TableStore) -> DataFrame:
    """Return failure metrics per day and task for the outcomes processed so far."""
    schema = (
        "window_start timestamp_ntz, task_id string, attempts bigint, failures bigint, "
        "failing_workflows bigint, alert boolean"
    )
    return store.read(FAILURE_WINDOWS, or_empty=schema)


def _update_windows(store: TableStore, outcomes: DataFrame) -> None:
    """Recompute failure windows only for the days present in the batch."""
    incoming_df = get_distinct_attempts_with_day(to_audit_entries(outcomes))
    days = outcomes.agg(collect_set(to_date("reported_at"))).first()[0]
    if not days:
        return
    seen_df = store.read(SEEN_ATTEMPTS, or_empty=incoming_df.schema).filter(
        col("day").isin(days)
    )
    new_attempts = store.write(
        SEEN_ATTEMPTS, incoming_df.join(seen_df, "outcome_id", "left_anti")
    )
    recomputed_df = failure_windows(seen_df.unionByName(store.open(new_attempts)))
    existing_df = store.read(FAILURE_WINDOWS, or_empty=recomputed_df.schema)
    windows_df = existing_df.filter(~to_date("window_start").isin(days)).unionByName(
        recomputed_df
    )
    store.publish(
        replace={
            FAILURE_WINDOWS: store.write(FAILURE_WINDOWS, windows_df.hint("rebalance"))
        },
        append={SEEN_ATTEMPTS: new_attempts},
    )
