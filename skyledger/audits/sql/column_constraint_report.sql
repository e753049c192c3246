SELECT *, violations = 0 AS passed
FROM (
    SELECT 'cities' AS table_name, 'city_length' AS rule_name,
           count(*) FILTER (length(city) > 64) AS violations, count(*) AS total
    FROM cities
    UNION ALL
    SELECT 'gold_extract', 'city_length', count(*) FILTER (length(city) > 64), count(*)
    FROM gold_extract
    UNION ALL
    SELECT 'silver_readings',
           unnest(['city_length', 'city_null', 'obs_time_null', 'ingested_at_null']),
           unnest([count(*) FILTER (length(city) > 64), count(*) - count(city),
                   count(*) - count(obs_time), count(*) - count(ingested_at)]),
           count(*)
    FROM silver_readings
    UNION ALL
    SELECT 'landed_readings',
           unnest(['city_length', 'payload_null', 'payload_json']),
           unnest([count(*) FILTER (length(city) > 64), count(*) - count(payload),
                   count(payload) - count(kind)]),
           count(*)
    FROM landed_readings LEFT JOIN $valid_payloads USING (payload)
)
