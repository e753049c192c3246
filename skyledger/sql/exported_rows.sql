-- The staged rows past the cursor, or none if any of their payloads is not UTF-8.
SELECT city, obs_time, try(decode(payload)) AS payload, ingested_at
FROM staged_readings AS staged
WHERE ingested_at > $landing_cursor
QUALIFY bool_and(try(decode(staged.payload)) IS NOT NULL) OVER ()
