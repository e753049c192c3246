WITH landed AS $parsed_landed
SELECT bad.city, bad.obs_time, bad.ingested_at AS bad_ingested_at,
       good.ingested_at AS repaired_at, good.temperature_c AS repaired_c
FROM (
    SELECT DISTINCT city, obs_time, ingested_at FROM landed
    WHERE (temperature_c BETWEEN -90 AND 60) IS NOT TRUE
) AS bad
LEFT JOIN (SELECT * FROM landed WHERE temperature_c BETWEEN -90 AND 60) AS good
    ON good.city = bad.city AND good.obs_time = bad.obs_time
    AND good.ingested_at > bad.ingested_at
    AND good.ingested_at <= bad.ingested_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (
    PARTITION BY bad.city, bad.obs_time, bad.ingested_at
    ORDER BY good.ingested_at, good.temperature_c DESC) = 1
