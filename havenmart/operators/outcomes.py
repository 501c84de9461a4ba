"""Health metrics for the daily job, derived from its reported task outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Maps each task of the daily job to the upstream tasks that must succeed first.
DAILY_TASK_DEPENDENCIES = {
    "load_incidents": (),
    "load_prices": (),
    "build_models": ("load_incidents", "load_prices"),
    "train_risk_model": ("build_models",),
}


def to_audit_entries(outcomes: DataFrame) -> DataFrame:
    """Map task outcomes to the audit log schema, without assigning ``log_id``."""
    return outcomes.selectExpr(
        "outcome_id",
        "dag_id",
        "task_id",
        "status",
        "execution_date",
        "coalesce(duration, 0) AS duration_seconds",
        "try_number",
        "nullif(exception, '') AS error_message",
        "reported_at AS created_at",
    )


def compute_task_reliability(entries: DataFrame) -> DataFrame:
    """Compute failures, reruns, durations and the latest status per DAG and task.

    Duplicate audit entries are counted once.
    """
    is_failed = col("status") == FAILED
    return (
        entries.drop("error_message", "execution_date")
        .distinct()
        .groupBy("dag_id", "task_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed).alias("failures"),
            (count_if(is_failed) / count("*")).alias("failure_rate"),
            count_if(col("try_number") > 1).alias("reruns"),
            avg("duration_seconds").alias("mean_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
            max_by("status", struct("created_at", "outcome_id")).alias("last_status"),
            F.max(when(col("status") == SUCCESS, col("created_at"))).alias(
                "last_success_at"
            ),
        )
    )


def compute_task_progress(entries: DataFrame) -> DataFrame:
    """Return each run's four tasks with their ``next_try`` and ``state``: done, ready or blocked."""

    def aggregate_attempts(task_id: str) -> Column:
        done_sql = f"bool_or(task_id = '{task_id}' AND status = '{SUCCESS}')"
        last_try_sql = (
            f"coalesce(max(try_number) FILTER (WHERE task_id = '{task_id}'), 0)"
        )
        return expr(f"({done_sql} AS done, {last_try_sql} + 1 AS next_try)").alias(
            task_id
        )

    def build_task_state(task_id: str) -> Column:
        is_ready = expr(
            " AND ".join(
                [
                    "true",
                    *(
                        f"{upstream}.done"
                        for upstream in DAILY_TASK_DEPENDENCIES[task_id]
                    ),
                ]
            )
        )
        state = (
            when(col(f"{task_id}.done"), "done")
            .when(is_ready, "ready")
            .otherwise("blocked")
        )
        return struct(
            lit(task_id).alias("task_id"), state.alias("state"), f"{task_id}.next_try"
        )

    runs = entries.groupBy("dag_id", "execution_date").agg(
        *map(aggregate_attempts, DAILY_TASK_DEPENDENCIES)
    )
    return runs.select(
        "dag_id",
        "execution_date",
        inline(array(*map(build_task_state, DAILY_TASK_DEPENDENCIES))),
    )


def build_resume_plan(entries: DataFrame) -> DataFrame:
    """Return the remaining tasks of unfinished runs, including tasks with no reported outcome."""
    return compute_task_progress(entries).filter("state != 'done'")


def get_distinct_attempts_with_day(entries: DataFrame) -> DataFrame:
    """Return deduplicated attempts with the ``day`` on which each was reported."""
    return entries.select(
        to_date("created_at").alias("day"),
        "task_id",
        "outcome_id",
        when(col("status") == FAILED, col("dag_id")).alias("failing_workflow"),
    ).distinct()


def failure_windows(attempts: DataFrame) -> DataFrame:
    """Count attempts and failures per day and task, setting ``alert`` when at least half failed."""
    failure_count = F.sum(when(isnull("failing_workflow"), 0).otherwise(col("count")))
    return (
        attempts.groupBy("day", "task_id", "failing_workflow")
        .count()
        .groupBy(col("day").cast("timestamp_ntz").alias("window_start"), "task_id")
        .agg(
            F.sum("count").alias("attempts"),
            failure_count.alias("failures"),
            count("failing_workflow").alias("failing_workflows"),
        )
        .withColumn("alert", expr("2 * failures >= attempts"))
    )
