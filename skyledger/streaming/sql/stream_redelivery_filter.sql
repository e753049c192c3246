SELECT DISTINCT city, obs_time, payload, ingested_at FROM landed_readings
