"""DuckDB reference queries for the entry points in ``dashboard``."""

from havenmart.queries.common_sql import LOCATED_CTE, MART_CTE, STAGED_CTE
from havenmart.queries.forecasts_sql import BASELINE_RISK_PREDICTIONS

YEARLY_TREND = f"""
WITH {STAGED_CTE}
SELECT iyear AS year, count(*) AS total_attacks, sum(coalesce(nkill, 0)) AS total_killed,
       sum(coalesce(nwound, 0)) AS total_wounded
FROM staged WHERE imonth IS NOT NULL AND iday IS NOT NULL GROUP BY iyear
"""

DASHBOARD_REFRESH = f"""
SELECT coalesce(sum(total_attacks), 0)::BIGINT AS total_attacks,
       coalesce(sum(total_killed), 0) AS total_killed,
       first(year ORDER BY total_attacks DESC, year) AS peak_year, 'N/A' AS safest_country
FROM ({YEARLY_TREND})
"""

RECENT_LOCATIONS = f"""
WITH {LOCATED_CTE}
SELECT eventid AS event_id, iyear AS year, imonth AS month, latitude, longitude,
       country_txt AS country_name, city AS city_name, coalesce(nkill, 0) AS killed
FROM located ORDER BY iyear DESC, imonth DESC, eventid LIMIT 2000
"""

MAP_GRID_DENSITY = f"""
WITH {LOCATED_CTE},
zoomed AS (
    SELECT *, unnest([4, 1, 0.25]::DOUBLE[]) AS cell_degrees
    FROM located WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT cell_degrees, floor(latitude / cell_degrees)::BIGINT AS cell_row,
       floor(longitude / cell_degrees)::BIGINT AS cell_col, count(*) AS incidents,
       sum(coalesce(nkill, 0)) AS killed, max(iyear) AS last_year
FROM zoomed GROUP BY ALL
"""

LATEST_SIGNALS = f"""
WITH {MART_CTE}
SELECT row_number() OVER (ORDER BY property_index DESC NULLS FIRST, country_name) AS sort_order,
       country_name, year, investment_signal, property_index, total_attacks
FROM mart WHERE year = (SELECT max(year) FROM mart)
"""

RISK_RANKING = f"""
SELECT row_number() OVER ranked AS risk_rank, country_name, prediction_year, predicted_attacks,
       risk_score, risk_rank = count(*) OVER () AS is_safest,
       first_value(prediction_year) OVER ranked AS headline_year
FROM ({BASELINE_RISK_PREDICTIONS})
WINDOW ranked AS (ORDER BY risk_score DESC, predicted_attacks DESC, country_name)
"""

TOP_RISK = f"""
SELECT country_name, risk_score, predicted_attacks, model_used
FROM ({BASELINE_RISK_PREDICTIONS})
ORDER BY risk_score DESC, predicted_attacks DESC, country_name LIMIT 10
"""

MODEL_SCOREBOARD = f"""
WITH entries AS (
    SELECT model_used, unnest(['last_value', 'mean_of_three']) AS model,
           unnest([last_value_accuracy, mean_of_three_accuracy]) AS own,
           unnest([mean_of_three_accuracy, last_value_accuracy]) AS other
    FROM ({BASELINE_RISK_PREDICTIONS})
)
SELECT model, count(*) AS countries, count(*) FILTER (model_used = model) AS wins,
       wins / countries AS win_share, avg(own) AS mean_accuracy,
       avg(own) - avg(other) AS accuracy_lead
FROM entries GROUP BY model
"""
