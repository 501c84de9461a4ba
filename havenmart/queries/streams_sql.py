"""Equivalent DuckDB batch SQL for the final results of the ``streams`` entry points."""

from havenmart.queries.audit_sql import AUDIT_LOG_APPEND
from havenmart.queries.common_sql import (
    FETCHED_INDEX_CTE,
    MERGED_MART_CTE,
    COUNTRY_NAME_EXPR,
    LATEST_UPDATES_CTE,
)

STREAM_INCIDENT_UPSERT = f"""
WITH {LATEST_UPDATES_CTE} SELECT * EXCLUDE (withdrawn) FROM winning_updates WHERE NOT withdrawn
"""

STREAM_RISK_SIGNALS = (
    f"WITH {MERGED_MART_CTE} SELECT * EXCLUDE (total_killed) FROM merged_mart"
)

STREAM_PRICE_INDEX = f"""
WITH {FETCHED_INDEX_CTE}
SELECT {COUNTRY_NAME_EXPR} AS country_name, year, avg(real_house_price_index) AS property_index,
       count(real_house_price_index) AS quarters
FROM fetched_index WHERE year > 1970 GROUP BY ALL
"""

STREAM_AUDIT_LOG_WITHOUT_ID = f"SELECT * EXCLUDE (log_id) FROM ({AUDIT_LOG_APPEND})"

STREAM_FAILURE_ALERTS = """
SELECT reported_at::DATE::TIMESTAMP AS window_start, task_id, count(*) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures,
       count(DISTINCT dag_id) FILTER (status = 'FAILED') AS failing_workflows,
       failures >= attempts / 2 AS alert
FROM (SELECT DISTINCT * FROM task_outcomes) GROUP BY 1, 2
"""
