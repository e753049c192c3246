SELECT source.city, source.obs_time,
       CASE WHEN stored.city IS NULL THEN 'insert'
            WHEN stored.ingested_at IS NULL THEN 'unversioned'
            WHEN source.ingested_at > stored.ingested_at THEN 'update'
            ELSE 'stale' END AS change_kind,
       stored.ingested_at AS old_ingested_at, source.ingested_at AS new_ingested_at,
       stored.temperature_c AS old_temperature_c, source.temperature_c AS new_temperature_c
FROM $newest_landed AS source LEFT JOIN silver_readings AS stored USING (city, obs_time)
WHERE source.ingested_at IS DISTINCT FROM stored.ingested_at
