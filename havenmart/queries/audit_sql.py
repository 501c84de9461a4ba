"""DuckDB reference queries for the entry points in ``audit``."""

AUDIT_LOG_APPEND = """
SELECT outcome_id, row_number() OVER (ORDER BY reported_at, outcome_id) AS log_id, dag_id, task_id,
       status, execution_date, coalesce(duration, 0) AS duration_seconds, try_number,
       nullif(exception, '') AS error_message, reported_at AS created_at
FROM (SELECT DISTINCT * FROM task_outcomes)
"""

TASK_RELIABILITY = """
SELECT dag_id, task_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       failures / attempts AS failure_rate, count(*) FILTER (try_number > 1) AS reruns,
       avg(coalesce(duration, 0)) AS mean_seconds, max(coalesce(duration, 0)) AS max_seconds,
       last(status ORDER BY reported_at, outcome_id) AS last_status,
       max(reported_at) FILTER (status = 'SUCCESS') AS last_success_at
FROM (SELECT DISTINCT * FROM task_outcomes) GROUP BY dag_id, task_id
"""

RUN_RESUME_PLAN = """
WITH runs AS (
    SELECT dag_id, execution_date, coalesce(list(task_id) FILTER (status = 'SUCCESS'), []) AS done
    FROM task_outcomes GROUP BY ALL
),
needed AS (
    SELECT *,
           unnest(['load_incidents', 'load_prices', 'build_models', 'train_risk_model']) AS task_id,
           unnest([[], [], ['load_incidents', 'load_prices'], ['build_models']]) AS needs
    FROM runs
),
tries AS (
    SELECT dag_id, execution_date, task_id, max(try_number) AS tried FROM task_outcomes GROUP BY ALL
)
SELECT dag_id, execution_date, task_id, if(list_has_all(done, needs), 'ready', 'blocked') AS state,
       coalesce(tried, 0) + 1 AS next_try
FROM needed LEFT JOIN tries USING (dag_id, execution_date, task_id)
WHERE NOT list_contains(done, task_id)
"""
