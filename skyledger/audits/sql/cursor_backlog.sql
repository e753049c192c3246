WITH feeds AS (
    SELECT feed_name, coalesce(last_loaded_at, TIMESTAMP '1970-01-02') AS current_cursor
    FROM export_cursors FULL JOIN (SELECT 'readings_to_backup' AS feed_name) USING (feed_name)
)
SELECT feed_name, current_cursor, count(city) AS pending_rows,
       count(DISTINCT city) AS pending_cities, min(obs_time) AS oldest_obs_time,
       coalesce(max(ingested_at), current_cursor) AS next_cursor
FROM feeds LEFT JOIN staged_readings ON ingested_at > current_cursor
GROUP BY feed_name, current_cursor
