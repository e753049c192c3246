SELECT city, obs_time, temperature_c,
       lag(temperature_c) OVER series AS previous_c, lead(temperature_c) OVER series AS next_c
FROM $distinct_silver
WHERE temperature_c BETWEEN -90 AND 60
WINDOW series AS (PARTITION BY city ORDER BY obs_time)
QUALIFY lag(obs_time) OVER series >= obs_time - INTERVAL 2 HOUR
    AND lead(obs_time) OVER series <= obs_time + INTERVAL 2 HOUR
    AND (round(temperature_c - greatest(previous_c, next_c), 6) > 10
         OR round(least(previous_c, next_c) - temperature_c, 6) > 10)
