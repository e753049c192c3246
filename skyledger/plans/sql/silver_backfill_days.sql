SELECT * FROM silver_readings
WHERE (obs_time::DATE BETWEEN '2024-02-27' AND '2024-02-29') IS NOT TRUE
UNION ALL
SELECT * FROM $newest_landed WHERE obs_time::DATE BETWEEN '2024-02-27' AND '2024-02-29'
