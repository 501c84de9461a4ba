"""Append-only audit log with one row per task attempt and sequential IDs starting at 1."""

from __future__ import annotations

import logging
import secrets
from dataclasses import astuple, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from havenmart.operators.numbering import add_row_numbers
from havenmart.operators.outcomes import to_audit_entries
from havenmart.runtime import create_small_df, utc_now
from havenmart.sources.inputs import SCHEMAS
from havenmart.sources.store import TableStore

log = logging.getLogger(__name__)

AUDIT_LOG = "etl_audit_logs"
AUDIT_SCHEMA = (
    "outcome_id bigint, log_id bigint, dag_id string, task_id string, status string, "
    "execution_date timestamp_ntz, duration_seconds double, try_number int, "
    "error_message string, created_at timestamp_ntz"
)


@dataclass(frozen=True, kw_only=True)
class Outcome:
    """The result of one task attempt, matching a row of the ``task_outcomes`` table."""

    outcome_id: int = field(default_factory=lambda: secrets.randbits(63))
    dag_id: str
    task_id: str
    status: str
    execution_date: datetime
    try_number: int
    duration: float | None = None
    exception: str | None = None
    reported_at: datetime = field(default_factory=utc_now)


def read_audit_log(store: TableStore) -> DataFrame:
    """Read the audit log, or return an empty DataFrame if nothing has been logged yet."""
    return store.read(AUDIT_LOG, or_empty=AUDIT_SCHEMA)


def append_outcomes(store: TableStore, outcomes: DataFrame) -> None:
    """Append new outcomes to the audit log in the order they were reported.

    Outcomes are deduplicated within the batch and against the log. IDs mostly increase over
    time, so the duplicate check can skip files whose IDs are all below the batch minimum.
    """
    min_outcome_id = outcomes.agg(F.min("outcome_id")).scalar()
    existing = read_audit_log(store).filter(col("outcome_id") >= min_outcome_id)
    new_entries = (
        to_audit_entries(outcomes).distinct().join(existing, "outcome_id", "left_anti")
    )
    order_by = [col("created_at"), col("outcome_id")]
    _append_audit_entries(
        store,
        add_row_numbers(new_entries, order_by, "log_id", first=_get_next_log_id(store)),
    )


def record_outcome(store: TableStore, outcome: Outcome) -> None:
    """Record one task attempt from this application. Errors are logged but never raised."""
    try:
        outcome_df = create_small_df(
            store.spark, [astuple(outcome)], SCHEMAS["task_outcomes"]
        )
        log_id = lit(_get_next_log_id(store)).cast("long")
        _append_audit_entries(
            store, to_audit_entries(outcome_df).withColumn("log_id", log_id)
        )
    except Exception:
        log.exception("could not add %s to the audit log", outcome)


def _get_next_log_id(store: TableStore) -> int:
    """Return the next log ID. IDs are contiguous, so a count gives the max with no column scan."""
    return store.read(AUDIT_LOG).count() + 1 if AUDIT_LOG in store else 1


def _append_audit_entries(store: TableStore, entries: DataFrame) -> None:
    aligned_entries = entries.select(*read_audit_log(store).columns)
    store.publish(append={AUDIT_LOG: store.write(AUDIT_LOG, aligned_entries)})
