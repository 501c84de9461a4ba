"""Equivalent DuckDB SQL for the ``quality`` entry points."""

from havenmart.queries.common_sql import (
    IS_IMPOSSIBLE_DATE,
    IS_LOCATED,
    PRICES_CTE,
    STAGED_CTE,
)

PRIMARY_KEY_CHECK = """
WITH delivery AS (SELECT * FROM incident_updates WHERE NOT withdrawn AND iyear > 1900)
SELECT 'fact_attacks' AS table_name, eventid AS event_id,
       if(eventid IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM delivery GROUP BY eventid HAVING eventid IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_narrative', eventid, 'repeated_key',
       count(DISTINCT coalesce(summary, 'No summary available')) AS texts
FROM delivery GROUP BY eventid HAVING texts > 1
"""

_FOREIGN_KEY_COLUMNS = {
    "date": ("iyear", "imonth", "iday"),
    "location": ("country_txt", "region_txt", "city", "latitude", "longitude"),
    "country": ("country_txt",),
    "attack": ("attacktype1_txt",),
    "target": ("targtype1_txt",),
    "weapon": ("weaptype1_txt",),
    "perpetrator": ("gname",),
    "narrative": ("eventid",),
    "economy": ("country_txt", "iyear"),
}

FOREIGN_KEY_CHECK = f"""
WITH {STAGED_CTE}, {PRICES_CTE},
children AS (SELECT DISTINCT * FROM incident_updates WHERE NOT withdrawn AND iyear > 1900),
priced AS (
    SELECT country_name AS country_txt, year AS iyear FROM prices
    WHERE country_name IN (SELECT country_txt FROM staged)
)
""" + " UNION ALL ".join(
    f"""
    SELECT update_id, '{dimension}' AS dimension, eventid
    FROM children ANTI JOIN {"priced" if dimension == "economy" else "staged"}
         USING ({", ".join(columns)})
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)}
    """ for dimension, columns in _FOREIGN_KEY_COLUMNS.items()
)

UPDATE_VALIDATION = f"""
WITH carried AS (SELECT * FROM incident_updates WHERE NOT withdrawn)
SELECT update_id, 'missing_id' AS rule_name, eventid FROM incident_updates WHERE eventid IS NULL
UNION SELECT update_id, 'bad_year', eventid FROM carried WHERE iyear IS NULL OR iyear <= 1900
UNION SELECT update_id, 'impossible_date', eventid FROM carried
      WHERE iyear > 1900 AND {IS_IMPOSSIBLE_DATE}
UNION SELECT update_id, 'bad_coordinates', eventid FROM carried
      WHERE abs(latitude) > 90 OR abs(longitude) > 180
UNION SELECT update_id, 'negative_casualties', eventid FROM carried WHERE nkill < 0 OR nwound < 0
"""

INCIDENT_COLUMN_PROFILE = """
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::TEXT FROM raw_incidents)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
),
all_columns AS (SELECT column_name, column_type FROM (DESCRIBE raw_incidents)),
counted AS (
    SELECT column_name, if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS content,
           count(*) AS n
    FROM cells JOIN all_columns USING (column_name) GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM raw_incidents) AS row_count,
       ((SELECT count(*) FROM raw_incidents) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(content) AS distinct_count, coalesce(max(n), 0) AS top_value_rows,
       coalesce(sum(n) FILTER (content LIKE ' %' OR content LIKE '% '), 0)::BIGINT AS padded_count
FROM all_columns LEFT JOIN counted USING (column_name) GROUP BY column_name
"""

MART_RECONCILIATION = f"""
WITH {PRICES_CTE},
judged AS (
    SELECT country_txt, nkill,
           CASE WHEN iyear IS NULL OR iyear <= 1900 THEN 'bad_year'
                WHEN imonth IS NULL OR iday IS NULL THEN 'no_date'
                WHEN NOT ({IS_LOCATED}) THEN 'no_location'
                WHEN country_txt NOT IN (SELECT country_name FROM prices) THEN 'no_price_country'
                WHEN year IS NULL THEN 'no_price_year'
                ELSE 'in_mart' END AS outcome
    FROM raw_incidents LEFT JOIN prices ON country_name = country_txt AND year = iyear
)
SELECT country_txt AS country_name, outcome, count(*) AS incidents,
       sum(coalesce(nkill, 0)) AS killed
FROM judged GROUP BY ALL
"""

COUNTRY_NAME_MISMATCHES = f"""
WITH {STAGED_CTE}, {PRICES_CTE},
uses (side, country_name, year) AS (
    SELECT 'incidents', country_txt, iyear FROM staged WHERE country_txt IS NOT NULL
    UNION ALL SELECT 'prices', country_name, year FROM quarterly_prices
),
names AS (
    SELECT side, country_name, count(*) AS row_count, min(year) AS first_year,
           max(year) AS last_year, lower(nfc_normalize(trim(country_name, ' '))) AS folded
    FROM uses GROUP BY side, country_name
)
SELECT * EXCLUDE (folded),
       (SELECT country_name FROM names o WHERE o.side <> n.side AND o.folded = n.folded
        ORDER BY row_count DESC, country_name LIMIT 1) AS suggestion
FROM names n
WHERE NOT EXISTS (FROM names o WHERE o.side <> n.side AND o.country_name = n.country_name)
"""

DUPLICATE_REPORTS = f"""
WITH {STAGED_CTE}
SELECT eventid AS event_id, min(eventid) OVER same AS first_event_id,
       count(*) OVER same AS report_count,
       count(DISTINCT coalesce(nkill, 0)) OVER same > 1 AS tolls_differ
FROM staged
WHERE imonth > 0 AND iday > 0 AND country_txt IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW same AS (PARTITION BY iyear, imonth, iday, country_txt, latitude, longitude,
                attacktype1_txt, targtype1_txt, weaptype1_txt, gname)
QUALIFY report_count > 1
"""
