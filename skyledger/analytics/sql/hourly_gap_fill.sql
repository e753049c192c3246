WITH readings AS (
    SELECT * FROM $distinct_silver WHERE temperature_c BETWEEN -90 AND 60
), grid AS (
    SELECT city,
           unnest(generate_series(
               date_trunc('hour', min(obs_time)), max(obs_time), INTERVAL 1 HOUR)) AS hour_start
    FROM readings
    GROUP BY city
)
SELECT grid.city, hour_start,
       CASE WHEN a.obs_time = hour_start THEN a.temperature_c
            WHEN b.obs_time <= a.obs_time + INTERVAL 6 HOUR
            THEN a.temperature_c + (b.temperature_c - a.temperature_c)
                * epoch(hour_start - a.obs_time) / epoch(b.obs_time - a.obs_time)
       END AS temperature_c,
       CASE WHEN a.obs_time = hour_start THEN 'observed'
            WHEN b.obs_time <= a.obs_time + INTERVAL 6 HOUR THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM grid
ASOF JOIN readings AS a ON a.city = grid.city AND a.obs_time <= hour_start
ASOF JOIN readings AS b ON b.city = grid.city AND b.obs_time >= hour_start
