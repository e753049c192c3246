SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
       count(*) FILTER (temperature_c IS NULL) AS null_temperatures,
       count(*) FILTER (temperature_c NOT BETWEEN -90 AND 60) AS impossible_temperatures,
       null_temperatures * 20 < row_count AS null_check_passed,
       impossible_temperatures = 0 AS range_check_passed
FROM (
    SELECT temperature_c,
           time_bucket(INTERVAL 6 HOUR, ingested_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM $parsed_landed
)
GROUP BY window_start
