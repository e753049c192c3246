WITH versions AS (
    SELECT *, [temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh] AS measures
    FROM $parsed_landed
    QUALIFY row_number() OVER (
        PARTITION BY city, obs_time, ingested_at
        ORDER BY temperature_c DESC NULLS LAST, humidity_pct DESC NULLS LAST,
                 precipitation_mm DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY measures IS DISTINCT FROM
            lag(measures) OVER (PARTITION BY city, obs_time ORDER BY ingested_at)
)
SELECT city, obs_time, row_number() OVER reading AS version_no, ingested_at AS valid_from,
       lead(ingested_at) OVER reading AS valid_to,
       temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh
FROM changes
WINDOW reading AS (PARTITION BY city, obs_time ORDER BY ingested_at)
