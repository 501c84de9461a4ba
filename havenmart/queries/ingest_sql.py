"""Equivalent DuckDB SQL for the ``ingest`` entry points."""

from havenmart.queries.common_sql import FETCHED_INDEX_CTE, RESPONSES_CTE

PRICE_INDEX_INGEST = f"WITH {FETCHED_INDEX_CTE} SELECT * FROM fetched_index"

PRICE_OBSERVATIONS = (
    f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (fetched_at) FROM observations"
)

PRICE_RESPONSE_CHECK = f"""
WITH {RESPONSES_CTE},
sizes AS (
    SELECT fetch_id,
           (SELECT count(*) FROM cube_series s WHERE s.fetch_id = r.fetch_id) AS series_count,
           (SELECT count(*) FROM cube_values v WHERE v.fetch_id = r.fetch_id) AS observation_count,
           (SELECT count(*) FROM cube_values v
            WHERE v.fetch_id = r.fetch_id AND real_house_price_index IS NULL) AS null_count
    FROM replies r WHERE verdict = 'ok'
)
SELECT fetch_id, verdict, series_count, observation_count, null_count
FROM replies LEFT JOIN sizes USING (fetch_id)
"""

PRICE_REVISION_HISTORY = f"""
WITH {RESPONSES_CTE}
SELECT country, period, len(seen) AS vintages, seen[1] AS first_index, seen[-1] AS latest_index,
       list_min(seen) AS lowest_index, list_max(seen) AS highest_index,
       (lowest_index > 100) <> (highest_index > 100) AS crosses_base
FROM (
    SELECT country, period,
           list(real_house_price_index ORDER BY fetched_at, fetch_id, real_house_price_index)
               AS seen
    FROM observations
    WHERE real_house_price_index IS NOT NULL AND period SIMILAR TO '....-Q[1-4]'
          AND year BETWEEN 1970 AND 2020
    GROUP BY ALL
)
WHERE list_unique(seen) > 1
"""
