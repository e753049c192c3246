-- Staging, with parsed measures, after all good responses have been applied in order.
WITH writes AS (
    SELECT *, fetched_at AS ingested_at, 1 AS turn
    FROM $response_elements
    WHERE obs_time <= fetched_at
      AND response_id IN (SELECT response_id FROM $assessed_responses WHERE outcome = 'ok')
    QUALIFY place = max(place) OVER (PARTITION BY response_id, obs_time)
), stored AS (
    SELECT city, obs_time, ingested_at, measures.* EXCLUDE (payload), 0 AS turn,
           try(decode(staged.payload)) IS NULL AS is_undecodable
    FROM staged_readings AS staged
    LEFT JOIN $payload_measures AS measures ON measures.payload = try(decode(staged.payload))
), changes AS (
    SELECT *, [temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh] AS measures
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM writes)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (
        PARTITION BY city, obs_time ORDER BY turn, fetched_at, response_id)
)
SELECT city, obs_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at,
       coalesce(is_undecodable, false) AS is_undecodable
FROM changes
QUALIFY row_number() OVER (
    PARTITION BY city, obs_time ORDER BY turn DESC, fetched_at DESC, response_id DESC) = 1
