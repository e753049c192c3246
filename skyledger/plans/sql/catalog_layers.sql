-- A pair of run and city stands in for the city, so that each run is summarized on its own.
WITH bronze AS (
    SELECT *, landed_at < '2024-03-08' AS is_early, unnest(if(is_early, [1, 2], [2])) AS run_no
    FROM $parsed_landed
), silver AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, city, obs_time) AS copies
    FROM bronze
    QUALIFY row_number() OVER (
        PARTITION BY run_no, city, obs_time
        ORDER BY ingested_at DESC, is_early DESC, temperature_c DESC NULLS LAST,
                 humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                 wind_speed_kmh DESC NULLS LAST) = 1
), hourly AS (
    SELECT * REPLACE ({'run_no': run_no, 'name': city} AS city) FROM silver
), counts AS (
    SELECT city, obs_time::DATE AS obs_date, sum(copies)::BIGINT AS bronze_rows,
           count(*) AS silver_rows, max(ingested_at) AS silver_version,
           max(temperature_c) AS silver_max_temp_c
    FROM hourly
    GROUP BY ALL
)
SELECT counts.city.run_no AS run_no, counts.city.name AS city, obs_date, bronze_rows, silver_rows,
       silver_version, silver_max_temp_c, avg_temp_c AS gold_avg_temp_c, readings AS gold_readings
FROM counts JOIN $daily_figures USING (city, obs_date)
