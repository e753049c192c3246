WITH revisions AS (SELECT * FROM $parsed_landed WHERE temperature_c BETWEEN -90 AND 60)
SELECT city, obs_time,
       newest.ingested_at AS current_ingested_at, newest.temperature_c AS current_temperature_c,
       good.ingested_at AS good_ingested_at, good.temperature_c AS good_temperature_c
FROM $newest_landed AS newest JOIN $newest_revisions AS good USING (city, obs_time)
WHERE (newest.temperature_c BETWEEN -90 AND 60) IS NOT TRUE
