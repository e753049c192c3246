SELECT batch_name, min(landed_at) AS landed_at, count(*) AS row_count,
       count(DISTINCT city) AS city_count, max(ingested_at) AS high_water_mark,
       count(*) FILTER (known IS NULL) AS new_rows,
       count(*) FILTER (ingested_at > known) AS correction_rows,
       count(*) FILTER (ingested_at = known) AS repeat_rows,
       count(*) FILTER (ingested_at < known) AS stale_rows
FROM (
    SELECT *, max(ingested_at) OVER (
        PARTITION BY city, obs_time ORDER BY epoch_us(landed_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
    FROM landed_readings
)
GROUP BY batch_name
