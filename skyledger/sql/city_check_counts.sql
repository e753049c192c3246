-- What the silver checks count, per city.
SELECT city, count(*) AS row_count, count(*) FILTER (copy_no = 2) AS repeated_keys,
       count(*) FILTER (city IS NULL OR obs_time IS NULL) AS null_key_rows,
       count(*) FILTER (temperature_c IS NULL) AS null_temperatures,
       count(*) FILTER (isnan(temperature_c) OR temperature_c < -90 OR temperature_c > 60)
           AS impossible_temperatures
FROM (SELECT *, row_number() OVER (PARTITION BY city, obs_time) AS copy_no FROM silver_readings)
GROUP BY city
