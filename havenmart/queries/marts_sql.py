"""Equivalent DuckDB SQL for the ``marts`` entry points."""

from havenmart.queries.common_sql import (
    LOCATED_CTE,
    MART_CTE,
    PRICES_CTE,
    SECURITY_CTE,
    SIGNAL_EXPR,
)

SECURITY_METRICS = f"WITH {SECURITY_CTE} SELECT * FROM security"

MART_RISK_ANALYSIS = f"WITH {MART_CTE} SELECT * FROM mart"

ZERO_FILLED_RISK_MART = f"""
WITH {SECURITY_CTE}, {PRICES_CTE},
filled AS (
    SELECT country_name, year, coalesce(total_attacks, 0) AS total_attacks,
           coalesce(total_killed, 0) AS total_killed, property_index
    FROM prices LEFT JOIN security USING (country_name, year)
)
SELECT *, {SIGNAL_EXPR} AS investment_signal FROM filled
"""

QUARTERLY_RISK_MART = f"""
WITH {LOCATED_CTE}, {PRICES_CTE},
quarters AS (
    SELECT country_txt AS country_name, iyear || '-Q' || (imonth + 2) // 3 AS period,
           4 * iyear + (imonth + 2) // 3 AS number, count(*) AS total_attacks
    FROM located WHERE imonth BETWEEN 1 AND 12 GROUP BY ALL
),
priced AS (
    SELECT country_name, period, avg(property_index) AS property_index
    FROM quarterly_prices WHERE property_index IS NOT NULL GROUP BY ALL
)
SELECT q.country_name, q.period, q.total_attacks,
       (SELECT sum(total_attacks)::BIGINT FROM quarters e
        WHERE e.country_name = q.country_name AND e.number BETWEEN q.number - 3 AND q.number
       ) AS attacks_4q,
       p.period AS price_period, p.property_index
FROM quarters q ASOF LEFT JOIN priced p ON q.country_name = p.country_name AND q.period >= p.period
"""

SIGNAL_STREAKS = f"""
WITH {MART_CTE},
numbered AS (
    SELECT *, year - row_number() OVER (
        PARTITION BY country_name, investment_signal ORDER BY year) AS streak
    FROM mart
),
streaks AS (
    SELECT country_name, min(year) AS first_year, max(year) AS last_year, investment_signal,
           sum(total_attacks)::BIGINT AS total_attacks
    FROM numbered GROUP BY country_name, investment_signal, streak
)
SELECT s.*, m.investment_signal AS next_signal
FROM streaks s LEFT JOIN mart m ON m.country_name = s.country_name AND m.year = s.last_year + 1
"""

ATTACK_PRICE_CORRELATION = f"""
WITH {SECURITY_CTE}, {PRICES_CTE},
growth AS (
    SELECT p.country_name, p.year, p.property_index / b.property_index - 1 AS rate
    FROM prices p JOIN prices b ON b.country_name = p.country_name AND b.year = p.year - 1
    WHERE p.property_index > 0 AND b.property_index > 0
)
SELECT s.country_name, (g.year - s.year)::INT AS lag_years, count(*) AS pairs,
       CASE WHEN count(DISTINCT total_attacks) = 1 OR count(DISTINCT rate) = 1 THEN NULL
            WHEN abs(corr(total_attacks, rate)) <= 1e-9 THEN 0
            ELSE corr(total_attacks, rate) END AS correlation
FROM security s JOIN growth g ON g.country_name = s.country_name AND g.year - s.year IN (0, 1, 2)
GROUP BY 1, 2 HAVING count(*) >= 3
"""
