WITH readings AS (
    SELECT city, (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 36e8 AS hours,
           first(temperature_c ORDER BY ingested_at DESC, temperature_c DESC)
               - first(temperature_c ORDER BY ingested_at, temperature_c DESC) AS change
    FROM $parsed_landed
    WHERE temperature_c BETWEEN -90 AND 60
    GROUP BY city, obs_time
)
SELECT city, count(*) AS readings, count(*) FILTER (hours > 0) AS revised_readings,
       avg(change) FILTER (hours > 0) AS mean_change_c,
       avg(abs(change)) FILTER (hours > 0) AS mean_abs_change_c,
       max(abs(change)) FILTER (hours > 0) AS max_abs_change_c,
       avg(hours) FILTER (hours > 0) AS mean_settle_hours
FROM readings
GROUP BY city
