"""The daily job: load both sources, rebuild the warehouse, and forecast."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, to_date

from havenmart.operators.outcomes import DAILY_TASK_DEPENDENCIES, FAILED, SUCCESS
from havenmart.plans import ingest
from havenmart.plans.audit import AUDIT_LOG, Outcome, record_outcome
from havenmart.plans.predictions import refresh_predictions, read_incident_series
from havenmart.plans.warehouse import build_warehouse
from havenmart.runtime import run_concurrently
from havenmart.sources.locations import PathLike
from havenmart.sources.store import TableStore

DAG_ID = "risk_refresh"


def run_daily_refresh(
    spark: SparkSession,
    lake: PathLike,
    responses_path: PathLike,
    output_path: PathLike,
    run_date: date,
    redo: bool = False,
    typed: bool = False,
) -> TableStore:
    """Run or resume the job for one date and return the store containing its tables.

    ``lake`` is the raw bucket and ``responses_path`` is the landing directory for price
    responses. Tasks that already succeeded for this date are skipped unless ``redo`` is set.
    With ``typed``, extra columns in the incident files are stored as typed columns.
    """
    store = TableStore(spark, output_path)
    DailyRun(store, lake, responses_path, run_date, typed=typed).start(redo)
    return store


@dataclass(frozen=True)
class DailyRun:
    """A run for one date. Progress is tracked in the audit log, so any process can resume it.

    Each task publishes its tables atomically and is idempotent, so it is safe to retry after a
    crash between publishing and writing the audit entry.
    """

    store: TableStore
    lake: PathLike
    replies: PathLike
    run_date: date
    workflow: str = DAG_ID
    typed: bool = False

    def start(self, redo: bool = False) -> None:
        """Run pending tasks. A failure is logged and raised, and downstream tasks do not run."""
        try_numbers = self._open_tasks(redo)
        self._attempt(try_numbers, self.load_incidents, self.load_prices)
        self._attempt(try_numbers, self.build_models)
        self._attempt(try_numbers, self.train_risk_model)

    def load_incidents(self) -> None:
        ingest.load_incidents(self.store, self.lake, self.typed)

    def load_prices(self) -> None:
        ingest.load_prices(self.store, self.replies)

    def build_models(self) -> None:
        raw_tables = self.store.read_all([ingest.RAW_INCIDENTS, ingest.RAW_PRICES])
        build_warehouse(
            self.store, raw_tables[ingest.RAW_INCIDENTS], raw_tables[ingest.RAW_PRICES]
        )

    def train_risk_model(self) -> None:
        refresh_predictions(self.store, read_incident_series(self.store))

    def _open_tasks(self, redo: bool) -> dict[str, int]:
        """Map each pending task ID to its next try number.

        A task is complete if its latest attempt succeeded after all its upstream tasks completed.
        """
        if AUDIT_LOG not in self.store:
            return dict.fromkeys(DAILY_TASK_DEPENDENCIES, 1)
        run_entries = self.store.read(AUDIT_LOG).filter(
            (col("dag_id") == self.workflow)
            & (to_date("execution_date") == self.run_date)
        )
        latest_attempts = run_entries.groupBy("task_id").agg(
            F.max("try_number"), F.max("log_id"), max_by("status", "log_id")
        )
        try_counts, success_log_ids = {}, {}
        for task, try_number, log_id, status in latest_attempts.collect():
            try_counts[task] = try_number
            if status == SUCCESS and not redo:
                success_log_ids[task] = log_id
        for task, upstream in DAILY_TASK_DEPENDENCIES.items():
            if any(
                success_log_ids.get(dep, math.inf) > success_log_ids.get(task, 0)
                for dep in upstream
            ):
                success_log_ids.pop(task, None)
        return {
            task: try_counts.get(task, 0) + 1
            for task in DAILY_TASK_DEPENDENCIES
            if task not in success_log_ids
        }

    def _attempt(self, try_numbers: dict[str, int], *tasks: Callable[[], None]) -> None:
        """Run any pending ``tasks`` concurrently and log each outcome. They must be independent."""
        attempts = [
            partial(self._observe, task, try_numbers[task.__name__])
            for task in tasks
            if task.__name__ in try_numbers
        ]
        results = run_concurrently(self.store.spark, *attempts)
        for outcome, _ in results:
            record_outcome(self.store, outcome)
        for _, error in results:
            if error is not None:
                raise error

    def _observe(
        self, task: Callable[[], None], try_number: int
    ) -> tuple[Outcome, Exception | None]:
        start_time, error = time.monotonic(), None
        try:
            task()
        except Exception as exc:
            error = exc
        outcome = Outcome(
            dag_id=self.workflow,
            task_id=task.__name__,
            status=SUCCESS if error is None else FAILED,
            execution_date=datetime.combine(self.run_date, datetime.min.time()),
            try_number=try_number,
            duration=time.monotonic() - start_time,
            exception=None if error is None else f"{type(error).__name__}: {error}",
        )
        return outcome, error
