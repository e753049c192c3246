WITH judged AS (
    SELECT *, CASE WHEN city IS NULL OR obs_time IS NULL THEN 'null_key'
                   WHEN row_number() OVER newest_first > 1 THEN 'repeated_key'
                   WHEN temperature_c NOT BETWEEN -90 AND 60 THEN 'impossible_temperature'
              END AS reason
    FROM silver_readings
    WINDOW newest_first AS (
        PARTITION BY city, obs_time
        ORDER BY ingested_at DESC NULLS LAST, temperature_c DESC NULLS LAST,
                 humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                 wind_speed_kmh DESC NULLS LAST)
)
SELECT * FROM judged
UNION ALL
SELECT * REPLACE (NULL AS temperature_c, NULL AS reason)
FROM judged
WHERE reason = 'impossible_temperature'
