SELECT city, obs_time::DATE AS obs_date, count(*) AS readings,
       count(DISTINCT obs_time) AS distinct_times,
       count(*) FILTER (obs_time != date_trunc('hour', obs_time)) AS off_hour_rows
FROM silver_readings
GROUP BY ALL
HAVING count(*) > 24
