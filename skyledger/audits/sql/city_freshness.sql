WITH delivering AS (
    SELECT city, count(DISTINCT obs_time) AS readings, max(obs_time) AS last_obs_time,
           max(landed_at) AS last_landed_at,
           floor((epoch_us(max(max(landed_at)) OVER ()) - epoch_us(max(obs_time))) / 36e8)::BIGINT
               AS hours_behind
    FROM landed_readings
    GROUP BY city
)
SELECT city,
       CASE WHEN latitude IS NULL THEN 'unconfigured'
            WHEN readings IS NULL THEN 'silent'
            WHEN hours_behind > 24 THEN 'stale' ELSE 'fresh' END AS freshness,
       coalesce(readings, 0) AS readings, last_obs_time, last_landed_at, hours_behind
FROM cities FULL JOIN delivering USING (city)
