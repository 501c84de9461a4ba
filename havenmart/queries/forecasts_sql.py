"""Equivalent DuckDB SQL for the ``forecasts`` entry points that do not train a tree model."""

from havenmart.queries.common_sql import SECURITY_CTE

_FEATURES_CTE = f"""{SECURITY_CTE},
framed AS (
    SELECT country_name, year, total_attacks::DOUBLE AS annual_attacks,
           lag(annual_attacks, 1) OVER ordered AS attacks_lag1,
           lag(annual_attacks, 2) OVER ordered AS attacks_lag2,
           lag(annual_attacks, 3) OVER ordered AS attacks_lag3,
           list(annual_attacks) OVER (ordered ROWS 2 PRECEDING) AS latest,
           row_number() OVER ordered AS position, count(*) OVER whole AS observed,
           min(year) OVER whole AS first_year, max(year) OVER whole AS last_year,
           position - 3 <= (observed - 3) * 4 // 5 AS is_train
    FROM security
    WINDOW whole AS (PARTITION BY country_name),
           ordered AS (PARTITION BY country_name ORDER BY year)
)"""

_BASELINE_HOLDOUT_CTE = f"""{_FEATURES_CTE},
tests AS (
    SELECT country_name, observed, annual_attacks AS actual,
           unnest(['last_value', 'mean_of_three']) AS model,
           unnest([attacks_lag1, (attacks_lag1 + attacks_lag2 + attacks_lag3) / 3]) AS predicted
    FROM framed WHERE position > 3 AND NOT is_train
)"""

SERIES_ELIGIBILITY = f"""
WITH {SECURITY_CTE}
SELECT country_name, count(*) AS observed_years, min(year) AS first_year, max(year) AS last_year,
       last_year - first_year + 1 - observed_years AS missing_years,
       greatest(observed_years - 3, 0) AS complete_rows, complete_rows * 4 // 5 AS train_rows,
       complete_rows - train_rows AS test_rows, observed_years >= 10 AS can_evaluate,
       observed_years >= 13 AS can_forecast, count(*) OVER () AS country_count
FROM security GROUP BY country_name
"""

FEATURE_TABLE = f"""
WITH {_FEATURES_CTE}
SELECT country_name, year, annual_attacks, attacks_lag1, attacks_lag2, attacks_lag3,
       list_avg(latest) AS mean_3y, list_stddev_samp(latest) AS std_3y,
       attacks_lag1 - attacks_lag2 AS trend_1y,
       (year - first_year) / (last_year - first_year) AS year_scaled,
       ln(1 + annual_attacks) AS log_target, is_train
FROM framed WHERE observed >= 10 AND position > 3
"""

NEXT_PERIOD_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT country_name, last_year + 1 AS year, latest[3] AS attacks_lag1, latest[2] AS attacks_lag2,
       latest[1] AS attacks_lag3, list_avg(latest) AS mean_3y, list_stddev_pop(latest) AS std_3y,
       latest[3] - latest[2] AS trend_1y,
       (last_year + 1 - first_year) / (last_year - first_year) AS year_scaled
FROM framed WHERE observed >= 13 AND position = observed
"""

LEAK_FREE_FEATURES = f"""
WITH {SECURITY_CTE},
calendar AS (
    SELECT country_name, min(year) AS first_year, unnest(range(min(year), max(year) + 1)) AS year
    FROM security GROUP BY country_name HAVING count(*) >= 10
),
filled AS (
    SELECT *, coalesce(total_attacks, 0)::DOUBLE AS annual_attacks,
           list(annual_attacks) OVER (
               PARTITION BY country_name ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM calendar LEFT JOIN security USING (country_name, year)
)
SELECT country_name, year, annual_attacks, earlier[3] AS attacks_lag1, earlier[2] AS attacks_lag2,
       earlier[1] AS attacks_lag3, list_avg(earlier) AS mean_3y,
       list_stddev_samp(earlier) AS std_3y, earlier[3] - earlier[2] AS trend_1y,
       year - first_year AS years_since_first
FROM filled WHERE len(earlier) = 3
"""

BASELINE_RISK_PREDICTIONS = f"""
WITH {_BASELINE_HOLDOUT_CTE},
accuracies AS (
    SELECT country_name, model,
           greatest(0, 100 - 100 * avg(abs(actual - predicted) / (actual + 1))) AS accuracy
    FROM tests WHERE observed >= 13 GROUP BY ALL
),
contest AS (
    SELECT country_name, a.accuracy AS last_value_accuracy, b.accuracy AS mean_of_three_accuracy,
           a.accuracy >= b.accuracy - 1e-9 AS last_value_wins
    FROM accuracies a JOIN accuracies b USING (country_name)
    WHERE a.model = 'last_value' AND b.model = 'mean_of_three'
)
SELECT country_name, last_year + 1 AS prediction_year,
       round(if(last_value_wins, latest[3], list_avg(latest)), 2) AS predicted_attacks,
       if(predicted_attacks > 50, 100, predicted_attacks) AS risk_score,
       last_value_accuracy, mean_of_three_accuracy,
       if(last_value_wins, last_value_accuracy, mean_of_three_accuracy) AS winner_accuracy,
       if(last_value_wins, 'last_value', 'mean_of_three') AS model_used
FROM contest JOIN framed USING (country_name) WHERE position = observed
"""

BASELINE_REGRESSION_METRICS = f"""
WITH {_BASELINE_HOLDOUT_CTE},
errors AS (
    SELECT country_name AS country, model, count(*) AS test_rows,
           avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ^ 2) AS mse,
           var_pop(actual) AS variance
    FROM tests WHERE observed >= 10 GROUP BY ALL
)
SELECT country, model, test_rows, mae, sqrt(mse) AS rmse,
       CASE WHEN variance = 0 THEN (mse = 0)::DOUBLE
            WHEN abs(1 - mse / variance) <= 1e-9 THEN 0
            ELSE 1 - mse / variance END AS r2
FROM errors
"""
