SELECT city, obs_time, temperature_c AS temperature_2m, humidity_pct AS relative_humidity_2m,
       precipitation_mm AS precipitation, wind_speed_kmh AS wind_speed_10m, ingested_at
FROM $extracted_staging
