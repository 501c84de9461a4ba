"""Common table expressions shared by the DuckDB reference queries."""

STAGED_CTE = """staged AS (SELECT * FROM raw_incidents WHERE iyear > 1900)"""

IS_LOCATED = """
    iyear > 1900 AND imonth IS NOT NULL AND iday IS NOT NULL AND country_txt IS NOT NULL
    AND region_txt IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL"""

IS_IMPOSSIBLE_DATE = """
    imonth <> 0 AND iday <> 0
    AND try_strptime(iyear || '/' || imonth || '/' || iday, '%Y/%-m/%-d') IS NULL"""

LOCATED_CTE = f"""located AS (SELECT * FROM raw_incidents WHERE {IS_LOCATED})"""

SECURITY_CTE = f"""{LOCATED_CTE},
security AS (
    SELECT country_txt AS country_name, iyear AS year, count(*) AS total_attacks,
           sum(coalesce(nkill, 0)) AS total_killed
    FROM located GROUP BY ALL
)"""

COUNTRY_NAME_EXPR = """
    CASE country WHEN 'United States of America' THEN 'United States'
                 WHEN 'Korea' THEN 'South Korea' ELSE country END"""

PRICES_CTE = f"""quarterly_prices AS (
    SELECT {COUNTRY_NAME_EXPR} AS country_name, period, year, real_house_price_index AS property_index
    FROM raw_property_index WHERE year > 1970
),
prices AS (
    SELECT country_name, year, avg(property_index) AS property_index
    FROM quarterly_prices GROUP BY ALL
)"""

SIGNAL_EXPR = """
    CASE WHEN property_index > 100 AND total_attacks < 5 THEN 'Safe Haven (Growth)'
         WHEN property_index > 100 AND total_attacks > 50 THEN 'High Risk (Bubble)'
         ELSE 'Neutral' END"""

MART_CTE = f"""{SECURITY_CTE}, {PRICES_CTE},
mart AS (
    SELECT *, {SIGNAL_EXPR} AS investment_signal FROM security JOIN prices USING (country_name, year)
)"""

LATEST_UPDATES_CTE = """winning_updates AS (
    SELECT * FROM incident_updates WHERE eventid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY changed_at DESC, update_id DESC) = 1
)"""

INCIDENT_COLUMNS = """
    eventid, iyear, imonth, iday, country_txt, region_txt, city, latitude, longitude, nkill,
    nwound, attacktype1_txt, targtype1_txt, gname, weaptype1_txt, summary"""

MERGED_CTE = f"""{LATEST_UPDATES_CTE},
merged AS (
    SELECT {INCIDENT_COLUMNS} FROM raw_incidents ANTI JOIN winning_updates USING (eventid)
    UNION ALL
    SELECT {INCIDENT_COLUMNS} FROM winning_updates WHERE NOT withdrawn
)"""

MERGED_MART_CTE = f"""{MERGED_CTE}, {MART_CTE},
merged_mart AS (
    SELECT *, {SIGNAL_EXPR} AS investment_signal
    FROM (
        SELECT country_txt AS country_name, iyear AS year, count(*) AS total_attacks,
               sum(coalesce(nkill, 0)) AS total_killed
        FROM merged WHERE {IS_LOCATED} GROUP BY ALL
    ) JOIN prices USING (country_name, year)
)"""

RESPONSES_CTE = """bodies AS (
    SELECT fetch_id, fetched_at, http_status,
           CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM price_responses
),
cubes AS (
    SELECT fetch_id, fetched_at, http_status, body IS NOT NULL AS is_json,
           json_type(body, '$.dataSets[0].series') = 'OBJECT'
               AND json_type(body, '$.structure.dimensions.series[0].values') = 'ARRAY'
               AND json_type(body, '$.structure.dimensions.observation[0].values') = 'ARRAY'
               AS is_cube,
           json_extract(body, '$.dataSets[0].series') AS series,
           json_extract(body, '$.structure.dimensions.series[0].values[*]') AS countries,
           json_extract(body, '$.structure.dimensions.observation[0].values[*]') AS periods
    FROM bodies
),
cube_series AS (
    SELECT *, try_cast(regexp_extract(series_key, '^([0-9]+)(:|$)', 1) AS INT) AS country_at
    FROM (
        SELECT fetch_id, unnest(json_keys(series)) AS series_key,
               unnest(json_extract(series, '$.*')) AS content
        FROM cubes WHERE is_cube
    )
),
cube_values AS (
    SELECT *, try_cast(regexp_extract(obs_key, '^[0-9]+$') AS INT) AS period_at,
           try_cast(json_extract_string(observation, '$[0]') AS DOUBLE) AS real_house_price_index
    FROM (
        SELECT fetch_id, series_key, country_at,
               unnest(json_keys(content, '$.observations')) AS obs_key,
               unnest(json_extract(content, '$.observations.*')) AS observation
        FROM cube_series
    )
),
misplaced AS (
    SELECT fetch_id FROM cube_series JOIN cubes USING (fetch_id)
    WHERE country_at IS NULL OR country_at >= len(countries)
    UNION
    SELECT fetch_id FROM cube_values JOIN cubes USING (fetch_id)
    WHERE period_at IS NULL OR period_at >= len(periods)
),
replies AS (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                   WHEN NOT is_json THEN 'not_json'
                   WHEN is_cube IS NOT TRUE THEN 'wrong_layout'
                   WHEN fetch_id IN (FROM misplaced) THEN 'bad_position'
                   ELSE 'ok' END AS verdict
    FROM cubes
),
observations AS (
    SELECT fetch_id, fetched_at, series_key, obs_key,
           json_extract_string(countries[country_at + 1], '$.name') AS country,
           json_extract_string(periods[period_at + 1], '$.id') AS period,
           real_house_price_index,
           try_cast(regexp_extract(period, '^[0-9]{4}') AS BIGINT) AS year
    FROM cube_values JOIN replies USING (fetch_id) WHERE verdict = 'ok'
)"""

FETCHED_INDEX_CTE = f"""{RESPONSES_CTE},
fetched_index AS (
    SELECT country, period, real_house_price_index, year FROM observations
    WHERE period SIMILAR TO '....-Q[1-4]' AND year BETWEEN 1970 AND 2020
    QUALIFY row_number() OVER (
        PARTITION BY country, period
        ORDER BY fetched_at DESC, fetch_id DESC, real_house_price_index DESC NULLS LAST
    ) = 1
)"""
