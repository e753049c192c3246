SELECT *
FROM $newest_landed
JOIN (SELECT city, count(*) AS rows_seen FROM landed_readings GROUP BY city) USING (city)
QUALIFY obs_time = max(obs_time) OVER (PARTITION BY city)
