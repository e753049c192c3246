WITH hourly AS $newest_landed
SELECT *
FROM $daily_figures
JOIN (
    SELECT city, obs_time::DATE AS obs_date, max(landed_at) >= '2024-03-16' AS touched
    FROM landed_readings
    GROUP BY ALL
) USING (city, obs_date)
