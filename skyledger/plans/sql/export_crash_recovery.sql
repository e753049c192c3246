SELECT city, obs_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at,
       2::BIGINT AS deliveries
FROM $exported_rows LEFT JOIN $payload_measures USING (payload)
