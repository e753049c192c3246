WITH instants AS (
    SELECT city, ingested_at, count(*) AS copies,
           min(obs_time) AS earliest, max(obs_time) AS latest,
           ingested_at > lag(ingested_at) OVER (PARTITION BY city ORDER BY ingested_at)
               + INTERVAL 26 HOUR AS follows_pause
    FROM landed_readings
    GROUP BY city, ingested_at
)
SELECT city, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
       sum(copies)::BIGINT AS row_count,
       min(earliest) AS first_obs_time, max(latest) AS last_obs_time
FROM (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY city ORDER BY ingested_at) AS pauses
    FROM instants
)
GROUP BY city, pauses
