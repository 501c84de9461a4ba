"""Equivalent DuckDB SQL for the ``recovery`` entry points."""

from havenmart.queries.warehouse_sql import DIM_NARRATIVE, WAREHOUSE_BUILD

BACKUP_TABLES = f"""
WITH built AS (
    SELECT if(table_name LIKE 'mart%', 'mart.', 'warehouse.') || table_name AS name, row_count AS n
    FROM ({WAREHOUSE_BUILD})
)
SELECT name AS table_name, if(n > 0, 'SUCCESS', 'SKIPPED') AS status,
       if(n > 0, 'backups/2021-07-04/postgres/' || name || '.csv', NULL) AS backup_path,
       nullif(n, 0) AS row_count
FROM built
UNION ALL SELECT 'public.investment_risk_predictions', 'FAILED', NULL, NULL
"""

BACKUP_RAW_FILES = """
SELECT object_key, 'backups/2021-07-04/raw_files/' || object_key AS backup_key,
       octet_length(payload) AS size_bytes, sha256(payload) AS sha256
FROM lake_objects
"""

BACKUP_CSV_RELOAD = DIM_NARRATIVE

SNAPSHOT_WAREHOUSE = f"""
WITH saved AS (
    SELECT * FROM ({WAREHOUSE_BUILD})
    UNION ALL SELECT 'raw_incidents', count(*) FROM raw_incidents
    UNION ALL SELECT 'raw_property_index', count(*) FROM raw_property_index
)
SELECT '20210704_120000' AS snapshot_id, 'table' AS kind, table_name AS name, row_count,
       NULL::BIGINT AS size_bytes, NULL::TEXT AS sha256
FROM saved
UNION ALL
SELECT '20210704_120000', 'file', object_key, NULL, octet_length(payload), sha256(payload)
FROM lake_objects
"""
