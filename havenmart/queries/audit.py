"""Entry points for the daily job's task audit log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from havenmart.operators import outcomes
from havenmart.plans.audit import append_outcomes, read_audit_log
from havenmart.queries.common import create_scratch_store
from havenmart.sources.inputs import read_input


def audit_log_append(
    spark: SparkSession, data_dir: str, backlog_before: date = date(2021, 10, 1)
) -> DataFrame:
    """Append the backlog, then all task outcomes, and return the deduplicated audit log."""
    store = create_scratch_store(spark)
    task_outcomes = read_input(spark, data_dir, "task_outcomes")
    is_backlog = col("reported_at") < lit(backlog_before).cast("timestamp_ntz")
    append_outcomes(store, task_outcomes.filter(is_backlog))
    append_outcomes(store, task_outcomes)
    return read_audit_log(store)


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, retries, durations and the latest status per DAG and task."""
    return outcomes.compute_task_reliability(_read_audit_entries(spark, data_dir))


def run_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending tasks of incomplete daily runs, and whether each is ready or blocked."""
    return outcomes.build_resume_plan(_read_audit_entries(spark, data_dir))


def _read_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.to_audit_entries(read_input(spark, data_dir, "task_outcomes"))
