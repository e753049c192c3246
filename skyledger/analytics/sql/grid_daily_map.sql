SELECT (5 * floor(latitude / 5))::INT AS cell_lat, (5 * floor(longitude / 5))::INT AS cell_lon,
       obs_date, count(*) AS city_count,
       avg(avg_temp_c) FILTER (avg_temp_c BETWEEN -90 AND 60) AS avg_temp_c,
       min(min_temp_c) FILTER (min_temp_c BETWEEN -90 AND 60) AS min_temp_c,
       max(max_temp_c) FILTER (max_temp_c BETWEEN -90 AND 60) AS max_temp_c,
       avg(total_precip_mm) FILTER (isfinite(total_precip_mm)) AS avg_precip_mm
FROM serving_daily JOIN cities USING (city)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
