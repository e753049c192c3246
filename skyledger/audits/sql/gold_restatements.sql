WITH reported AS (
    WITH revisions AS (SELECT * FROM $parsed_landed WHERE landed_at < '2024-03-08'),
         hourly AS $newest_revisions
    SELECT * FROM $daily_figures
), restated AS (
    WITH hourly AS $newest_landed SELECT * FROM $daily_figures
)
SELECT city, obs_date,
       reported.readings AS old_readings, restated.readings AS new_readings,
       reported.avg_temp_c AS old_avg_temp_c, restated.avg_temp_c AS new_avg_temp_c,
       reported.total_precip_mm AS old_precip_mm, restated.total_precip_mm AS new_precip_mm
FROM reported JOIN restated USING (city, obs_date)
WHERE old_readings != new_readings
   OR old_avg_temp_c IS DISTINCT FROM new_avg_temp_c
   OR old_precip_mm IS DISTINCT FROM new_precip_mm
