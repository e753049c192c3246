SELECT city, obs_time, payload, ingested_at,
       min(landed_at) AS first_landed_at, count(*) AS deliveries
FROM landed_readings
GROUP BY city, obs_time, payload, ingested_at
QUALIFY ingested_at >= '2024-03-08'
     OR ingested_at = max(ingested_at) OVER (PARTITION BY city, obs_time)
