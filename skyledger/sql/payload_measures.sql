-- The four measures of each payload that has any member.
SELECT payload,
       max(number) FILTER (key_name = 'temperature_2m') AS temperature_c,
       max(number) FILTER (key_name = 'relative_humidity_2m') AS humidity_pct,
       max(number) FILTER (key_name = 'precipitation') AS precipitation_mm,
       max(number) FILTER (key_name = 'wind_speed_10m') AS wind_speed_kmh
FROM $payload_members
GROUP BY payload
