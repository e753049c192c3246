SELECT city, run_at, obs_time, ingested_at, temperature_c,
       (epoch_us(run_at) - epoch_us(obs_time)) // 60000000 AS age_minutes
FROM $parsed_landed
JOIN (SELECT DISTINCT landed_at::DATE + INTERVAL 7 HOUR AS run_at FROM landed_readings)
    ON greatest(landed_at, obs_time) <= run_at
QUALIFY row_number() OVER (
    PARTITION BY city, run_at
    ORDER BY obs_time DESC, ingested_at DESC, temperature_c DESC NULLS LAST) = 1
