SELECT city, hour(obs_time)::INT AS utc_hour, count(*) AS readings,
       avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS avg_temp_c,
       stddev_samp(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS stddev_temp_c,
       avg((precipitation_mm > 0)::INT)
           FILTER (isfinite(precipitation_mm) AND precipitation_mm >= 0) AS wet_share
FROM $distinct_silver
GROUP BY ALL
