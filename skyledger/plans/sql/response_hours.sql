SELECT response_id, city, obs_time, obs_time > fetched_at AS is_forecast,
       temperature_c AS temperature_2m, humidity_pct AS relative_humidity_2m,
       precipitation_mm AS precipitation, wind_speed_kmh AS wind_speed_10m
FROM $response_elements
WHERE response_id IN (SELECT response_id FROM $assessed_responses WHERE outcome = 'ok')
QUALIFY place = max(place) OVER (PARTITION BY response_id, obs_time)
