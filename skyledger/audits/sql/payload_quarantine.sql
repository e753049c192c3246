WITH required AS (
    SELECT payload, count(*) AS found, bool_and(json_type IN ('number', 'null')) AS is_numeric,
           max(number) FILTER (key_name = 'temperature_2m') AS temperature_c
    FROM $payload_members
    WHERE key_name IN ('temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m')
    GROUP BY payload
)
SELECT city, obs_time, payload, ingested_at, batch_name,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN kind IS NULL THEN 'invalid_json'
            WHEN kind != 'OBJECT' THEN 'not_object'
            WHEN found IS DISTINCT FROM 4 THEN 'missing_key'
            WHEN NOT is_numeric THEN 'wrong_type'
            WHEN temperature_c NOT BETWEEN -90 AND 60 THEN 'impossible_temperature' END AS reason
FROM landed_readings LEFT JOIN $valid_payloads USING (payload) LEFT JOIN required USING (payload)
WHERE reason IS NOT NULL
