SELECT city, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS day_count,
       sum(if(avg_temp_c < 18, 18 - avg_temp_c, 0)) AS heating_degree_days,
       sum(if(avg_temp_c > 18, avg_temp_c - 18, 0)) AS cooling_degree_days
FROM serving_daily
WHERE avg_temp_c BETWEEN -90 AND 60
GROUP BY ALL
