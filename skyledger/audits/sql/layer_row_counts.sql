WITH keys AS (
    SELECT 'staged_readings' AS table_name, city, obs_time::VARCHAR AS period FROM staged_readings
    UNION ALL SELECT 'landed_readings', city, obs_time::VARCHAR FROM landed_readings
    UNION ALL SELECT 'silver_readings', city, obs_time::VARCHAR FROM silver_readings
    UNION ALL SELECT 'gold_extract', city, obs_date FROM gold_extract
    UNION ALL SELECT 'serving_daily', city, obs_date::VARCHAR FROM serving_daily
)
SELECT table_name, count(keys.table_name) AS row_count, count(DISTINCT city) AS city_count,
       count(DISTINCT (city, period)) FILTER (city IS NOT NULL AND period IS NOT NULL) AS key_count,
       row_count > 0 AS not_empty
FROM (
    SELECT unnest(['staged_readings', 'landed_readings', 'silver_readings', 'gold_extract',
                   'serving_daily']) AS table_name
)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
