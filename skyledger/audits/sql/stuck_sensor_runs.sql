WITH marked AS (
    SELECT *, (temperature_c BETWEEN -90 AND 60
               AND temperature_c = lag(temperature_c) OVER series
               AND obs_time <= lag(obs_time) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS starts
    FROM $distinct_silver
    WINDOW series AS (PARTITION BY city ORDER BY obs_time)
)
SELECT city, min(obs_time) AS run_start, max(obs_time) AS run_end, count(*) AS readings,
       max(temperature_c) AS temperature_c
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY city ORDER BY obs_time) AS run_no FROM marked)
GROUP BY city, run_no
HAVING count(*) >= 6
