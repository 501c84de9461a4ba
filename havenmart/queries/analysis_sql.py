"""DuckDB reference queries for the exact (non-approximate) entry points in ``analysis``."""

from havenmart.queries.common_sql import LOCATED_CTE, STAGED_CTE

CASUALTY_ROLLUP = f"""
WITH {LOCATED_CTE}
SELECT CASE WHEN iyear IS NOT NULL THEN 'year' WHEN country_txt IS NOT NULL THEN 'country'
            WHEN region_txt IS NOT NULL THEN 'region' ELSE 'world' END AS grain,
       region_txt AS region_name, country_txt AS country_name, iyear AS year,
       count(*) AS total_attacks, sum(coalesce(nkill, 0)) AS total_killed,
       sum(coalesce(nwound, 0)) AS total_wounded,
       count(*) FILTER (nkill > 0) / count(*) AS lethal_share
FROM located GROUP BY ROLLUP (region_txt, country_txt, iyear) HAVING count(*) > 0
"""

DEADLIEST_CITIES = f"""
WITH {LOCATED_CTE},
cities AS (
    SELECT country_txt AS country_name, city AS city_name, count(*) AS incidents,
           sum(coalesce(nkill, 0)) AS total_killed
    FROM located WHERE city <> 'Unknown' GROUP BY ALL
)
SELECT country_name,
       row_number() OVER (country ORDER BY total_killed DESC, incidents DESC, city_name)::INT
           AS city_rank,
       city_name, incidents, total_killed,
       total_killed / nullif(sum(total_killed) OVER country, 0) AS killed_share
FROM cities WINDOW country AS (PARTITION BY country_name) QUALIFY city_rank <= 5
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {LOCATED_CTE},
busy AS (
    SELECT floor(4 * latitude)::BIGINT AS cell_row, floor(4 * longitude)::BIGINT AS cell_col,
           count(*) AS incidents
    FROM located WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL HAVING count(*) >= 3
),
touching AS (
    SELECT [a.cell_row, a.cell_col] AS cell, [b.cell_row, b.cell_col] AS other
    FROM busy a JOIN busy b ON b.cell_row BETWEEN a.cell_row - 1 AND a.cell_row + 1
                           AND b.cell_col BETWEEN a.cell_col - 1 AND a.cell_col + 1
),
reached (origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(other)
    UNION SELECT origin, other FROM reached JOIN touching USING (cell)
),
named AS (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell)
SELECT busy.*, origin[1] AS hotspot_row, origin[2] AS hotspot_col,
       count(*) OVER hotspot AS hotspot_cells,
       sum(incidents) OVER hotspot::BIGINT AS hotspot_incidents
FROM busy JOIN named ON cell = [cell_row, cell_col] WINDOW hotspot AS (PARTITION BY origin)
"""

PERPETRATOR_PROFILES = f"""
WITH {STAGED_CTE},
main_targets AS (
    SELECT gname, targtype1_txt AS main_target FROM staged WHERE targtype1_txt IS NOT NULL
    GROUP BY gname, targtype1_txt
    QUALIFY row_number() OVER (PARTITION BY gname ORDER BY count(*) DESC, targtype1_txt) = 1
)
SELECT gname AS group_name, count(*) AS incidents,
       sum(coalesce(nkill, 0) + coalesce(nwound, 0)) AS total_casualties,
       min(iyear) AS first_year, max(iyear) AS last_year, count(DISTINCT iyear) AS active_years,
       count(DISTINCT country_txt) AS countries, main_target
FROM staged LEFT JOIN main_targets USING (gname) WHERE gname IS NOT NULL GROUP BY ALL
"""

LINKED_GROUPS = f"""
WITH RECURSIVE {STAGED_CTE},
sightings AS (
    SELECT DISTINCT gname, country_txt, city, iyear, imonth, iday FROM staged
    WHERE imonth > 0 AND iday > 0 AND country_txt IS NOT NULL
          AND city <> 'Unknown' AND gname <> 'Unknown'
),
links AS (
    SELECT DISTINCT a.gname AS group_name, b.gname AS other
    FROM sightings a JOIN sightings b USING (country_txt, city, iyear, imonth, iday)
),
reached (origin, group_name) AS (
    SELECT group_name, group_name FROM links GROUP BY group_name HAVING group_name = min(other)
    UNION SELECT origin, other FROM reached JOIN links USING (group_name)
),
named AS (SELECT group_name, min(origin) AS network_name FROM reached GROUP BY group_name)
SELECT *, count(*) OVER (PARTITION BY network_name) AS network_size FROM named
"""
