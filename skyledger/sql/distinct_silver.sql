-- One row per complete key of silver.
WITH revisions AS (SELECT * FROM silver_readings WHERE city IS NOT NULL AND obs_time IS NOT NULL)
SELECT * FROM $newest_revisions
