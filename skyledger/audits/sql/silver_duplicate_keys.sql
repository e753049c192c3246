SELECT city, obs_time, count(*) AS copies FROM silver_readings GROUP BY ALL HAVING count(*) > 1
