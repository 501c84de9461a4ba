"""DuckDB reference queries for the entry points in ``changes``, each written as a full rebuild."""

from havenmart.queries.common_sql import FETCHED_INDEX_CTE, MERGED_CTE, MERGED_MART_CTE

INCIDENT_UPSERT = f"WITH {MERGED_CTE} SELECT * FROM merged"

INCREMENTAL_MART_REFRESH = f"""
WITH {MERGED_MART_CTE}
SELECT merged_mart.*, mart.investment_signal AS previous_signal
FROM merged_mart LEFT JOIN mart USING (country_name, year)
"""

LOCATION_DIMENSION_MERGE_WITHOUT_ID = """
WITH mentions AS (
    SELECT *, false AS is_update FROM raw_incidents
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM incident_updates WHERE NOT withdrawn
)
SELECT country_txt AS country_name, region_txt AS region_name, city AS city_name,
       latitude, longitude, bool_and(is_update) AS is_new
FROM mentions WHERE iyear > 1900 GROUP BY ALL
"""

PRICE_INDEX_UPSERT = f"""
WITH {FETCHED_INDEX_CTE},
stored_index AS (
    SELECT country, period, max(real_house_price_index) AS previous_index
    FROM raw_property_index GROUP BY ALL
)
SELECT country, period,
       if(f.period IS NULL, previous_index, f.real_house_price_index) AS real_house_price_index,
       previous_index,
       CASE WHEN s.period IS NULL THEN 'inserted' WHEN f.period IS NULL THEN 'kept'
            WHEN f.real_house_price_index IS DISTINCT FROM previous_index THEN 'revised'
            ELSE 'unchanged' END AS change_type
FROM stored_index s FULL JOIN fetched_index f USING (country, period)
"""
