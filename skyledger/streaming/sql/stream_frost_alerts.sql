SELECT city, obs_time, latitude, longitude, raised_at, temperature_c,
       if(temperature_c >= -90 AND temperature_c < 0, 'active', 'withdrawn') AS alert_state
FROM (
    SELECT city, obs_time, min(ingested_at) AS raised_at
    FROM $parsed_landed
    WHERE temperature_c >= -90 AND temperature_c < 0
    GROUP BY ALL
)
JOIN $newest_landed USING (city, obs_time)
LEFT JOIN cities USING (city)
