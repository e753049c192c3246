SELECT key_name, json_type, count(*) AS row_count, count(DISTINCT city) AS city_count,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       key_name IN ('temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m')
           AND json_type IN ('number', 'null') AS expected
FROM landed_readings JOIN $payload_members USING (payload)
GROUP BY key_name, json_type
