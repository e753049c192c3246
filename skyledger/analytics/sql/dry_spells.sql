SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_count,
       sum(total_precip_mm) AS total_precip_mm
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS spell
    FROM serving_daily
    WHERE total_precip_mm >= 0 AND total_precip_mm < 1
)
GROUP BY city, spell
HAVING count(*) >= 10
