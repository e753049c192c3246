WITH bad AS (SELECT batch_name FROM landed_readings WHERE landed_at::DATE = '2024-03-10'),
affected AS (
    SELECT city, obs_time, count(*) AS withdrawn_rows
    FROM landed_readings SEMI JOIN bad USING (batch_name)
    GROUP BY ALL
), remaining AS (
    WITH revisions AS (SELECT * FROM $parsed_landed ANTI JOIN bad USING (batch_name))
    SELECT * FROM $newest_revisions
)
SELECT city, obs_time,
       CASE WHEN remaining.ingested_at IS NULL THEN 'removed'
            WHEN remaining IS NOT DISTINCT FROM former THEN 'unchanged'
            ELSE 'reverted' END AS outcome,
       withdrawn_rows, remaining.* EXCLUDE (city, obs_time)
FROM affected
JOIN $newest_landed AS former USING (city, obs_time)
LEFT JOIN remaining USING (city, obs_time)
