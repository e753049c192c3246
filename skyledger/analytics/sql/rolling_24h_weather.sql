SELECT city, obs_time, count(*) OVER last_day AS readings,
       avg(temperature_c) FILTER (is_possible) OVER last_day AS avg_temp_c,
       min(temperature_c) FILTER (is_possible) OVER last_day AS min_temp_c,
       max(temperature_c) FILTER (is_possible) OVER last_day AS max_temp_c,
       sum(precipitation_mm) FILTER (isfinite(precipitation_mm) AND precipitation_mm >= 0)
           OVER last_day AS total_precip_mm,
       max(wind_speed_kmh) FILTER (isfinite(wind_speed_kmh) AND wind_speed_kmh >= 0)
           OVER last_day AS max_wind_kmh
FROM (SELECT *, temperature_c BETWEEN -90 AND 60 AS is_possible FROM $distinct_silver)
WINDOW last_day AS (PARTITION BY city ORDER BY epoch_us(obs_time) RANGE 86399999999 PRECEDING)
