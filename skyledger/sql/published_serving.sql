-- The serving table after an upsert of "sent", which the using query defines.
WITH changed AS (SELECT * FROM sent EXCEPT SELECT * EXCLUDE (loaded_at) FROM serving_daily)
SELECT * FROM serving_daily ANTI JOIN changed USING (city, obs_date)
UNION ALL
SELECT * REPLACE (readings::INT AS readings), TIMESTAMP '2024-03-23 07:00:00' FROM changed
