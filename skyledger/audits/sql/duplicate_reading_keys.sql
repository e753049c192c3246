SELECT city, obs_time, count(*) AS copies, count(DISTINCT ingested_at) AS versions,
       count(DISTINCT batch_name) AS batches,
       count(DISTINCT (ingested_at, payload)) > count(DISTINCT ingested_at) AS conflicting
FROM landed_readings
GROUP BY city, obs_time
HAVING count(*) > 1
