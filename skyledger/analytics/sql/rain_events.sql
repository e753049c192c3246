WITH wet AS (
    SELECT *, (obs_time <= lag(obs_time) OVER (PARTITION BY city ORDER BY obs_time)
               + INTERVAL 3 HOUR) IS NOT TRUE AS starts
    FROM $distinct_silver
    WHERE isfinite(precipitation_mm) AND precipitation_mm > 0
)
SELECT city, min(obs_time) AS event_start, max(obs_time) AS event_end, count(*) AS wet_readings,
       sum(precipitation_mm) AS total_mm, max(precipitation_mm) AS peak_mm,
       first(obs_time ORDER BY precipitation_mm DESC, obs_time) AS peak_time
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY city ORDER BY obs_time) AS event_no FROM wet)
GROUP BY city, event_no
