"""Equivalent DuckDB SQL for the ``warehouse`` entry points.

The queries omit ``location_id`` because its hash depends on how Spark formats coordinates.
"""

from havenmart.functions.keys import NULL_KEY_PART
from havenmart.queries.common_sql import LOCATED_CTE, MART_CTE, PRICES_CTE, STAGED_CTE

WAREHOUSE_BUILD = f"""
WITH {STAGED_CTE}, {MART_CTE},
counts AS (
    SELECT count(DISTINCT [country_txt]) AS dim_country,
           count(DISTINCT [attacktype1_txt]) AS dim_attack,
           count(DISTINCT [targtype1_txt]) AS dim_target,
           count(DISTINCT [weaptype1_txt]) AS dim_weapon,
           count(DISTINCT gname) AS dim_perpetrator,
           count(DISTINCT (iyear, imonth, iday)) AS dim_date,
           count(DISTINCT (country_txt, region_txt, city, latitude, longitude)) AS dim_location,
           count(*) AS dim_narrative,
           count(*) AS fact_attacks,
           (SELECT count(*) FROM prices
            WHERE country_name IN (SELECT country_txt FROM staged)) AS dim_economy,
           (SELECT count(*) FROM mart) AS mart_risk_analysis
    FROM staged
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count)
"""

# Maps the incident register's column names to their warehouse names.
STG_ATTACKS = f"""
WITH {STAGED_CTE}
SELECT eventid AS event_id, iyear AS year, imonth AS month, iday AS day,
       country_txt AS country_name, region_txt AS region_name, city AS city_name,
       latitude, longitude, coalesce(nkill, 0) AS killed, coalesce(nwound, 0) AS wounded,
       attacktype1_txt AS attack_type, targtype1_txt AS target_type, gname AS group_name,
       weaptype1_txt AS weapon_type, summary
FROM staged
"""

STG_ECONOMY = (
    f"WITH {PRICES_CTE} SELECT year, property_index, country_name FROM quarterly_prices"
)

DIM_LOOKUPS = f"""
WITH {STAGED_CTE},
members (dimension, member_name) AS (
    SELECT 'dim_country', country_txt FROM staged
    UNION SELECT 'dim_attack', attacktype1_txt FROM staged
    UNION SELECT 'dim_target', targtype1_txt FROM staged
    UNION SELECT 'dim_weapon', weaptype1_txt FROM staged
    UNION SELECT 'dim_perpetrator', gname FROM staged WHERE gname IS NOT NULL
)
SELECT dimension, md5(coalesce(member_name, '{NULL_KEY_PART}')) AS member_id, member_name
FROM members
"""

DIM_DATE = f"""
WITH {STAGED_CTE},
dates (year, month, day) AS (SELECT DISTINCT iyear, imonth, iday FROM staged)
SELECT md5(year || '-' || coalesce(month::TEXT, '{NULL_KEY_PART}')
                || '-' || coalesce(day::TEXT, '{NULL_KEY_PART}')) AS date_id,
       *, make_date(year, nullif(month, 0), nullif(day, 0)) AS full_date
FROM dates
"""

DIM_NARRATIVE = f"""
WITH {STAGED_CTE}
SELECT md5(eventid::TEXT) AS narrative_id, eventid AS original_event_id,
       coalesce(summary, 'No summary available') AS incident_summary
FROM staged
"""

DIM_LOCATION_WITHOUT_ID = f"""
WITH {STAGED_CTE}
SELECT DISTINCT md5(country_txt) AS country_id, country_txt AS country_name,
       region_txt AS region_name, city AS city_name, latitude, longitude
FROM staged
"""

ECONOMIC_METRICS = f"""
WITH {STAGED_CTE}, {PRICES_CTE}
SELECT * FROM prices WHERE country_name IN (SELECT country_txt FROM staged)
"""

DIM_ECONOMY = f"""
SELECT md5(country_name || '-' || year) AS economy_id, md5(country_name) AS country_id,
       year, property_index
FROM ({ECONOMIC_METRICS})
"""

FACT_ATTACKS_WITHOUT_LOCATION = f"""
WITH {STAGED_CTE}, {PRICES_CTE}
SELECT md5(iyear || '-' || imonth || '-' || iday) AS date_id, md5(attacktype1_txt) AS attack_id,
       md5(targtype1_txt) AS target_id, md5(gname) AS perpetrator_id,
       md5(weaptype1_txt) AS weapon_id, md5(eventid::TEXT) AS narrative_id,
       md5(country_name || '-' || year) AS economy_id, eventid AS event_id,
       coalesce(nkill, 0) AS killed, coalesce(nwound, 0) AS wounded,
       killed + wounded AS total_casualties, 1 AS incident_count
FROM staged LEFT JOIN prices ON country_name = country_txt AND year = iyear
"""

STAR_BREAKDOWN = f"""
WITH {LOCATED_CTE},
kinds AS (
    SELECT region_txt AS region_name, iyear // 10 * 10 AS decade, attacktype1_txt AS attack_type,
           targtype1_txt AS target_type, weaptype1_txt AS weapon_type, count(*) AS incidents,
           sum(coalesce(nkill, 0) + coalesce(nwound, 0)) AS total_casualties,
           count(DISTINCT gname) AS group_count
    FROM located
    WHERE attacktype1_txt IS NOT NULL AND targtype1_txt IS NOT NULL AND weaptype1_txt IS NOT NULL
    GROUP BY ALL
)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY region_name, decade) AS incident_share
FROM kinds
"""
