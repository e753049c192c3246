-- Each reading's newest row of "revisions", which the using query defines, in the shape of silver.
SELECT city, obs_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at
FROM revisions
QUALIFY row_number() OVER (
    PARTITION BY city, obs_time
    ORDER BY ingested_at DESC NULLS LAST, temperature_c DESC NULLS LAST,
             humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
             wind_speed_kmh DESC NULLS LAST) = 1
