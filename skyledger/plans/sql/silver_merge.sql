WITH source AS $newest_landed
SELECT source.*
FROM silver_readings AS stored JOIN source USING (city, obs_time)
WHERE source.ingested_at > stored.ingested_at
UNION ALL
SELECT stored.*
FROM silver_readings AS stored LEFT JOIN source USING (city, obs_time)
WHERE (source.ingested_at > stored.ingested_at) IS NOT TRUE
UNION ALL
SELECT * FROM source ANTI JOIN silver_readings USING (city, obs_time)
