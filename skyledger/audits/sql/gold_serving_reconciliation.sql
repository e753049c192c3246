WITH hourly AS (SELECT * FROM silver_readings WHERE city IS NOT NULL AND obs_time IS NOT NULL)
SELECT city, obs_date,
       CASE WHEN b.city IS NULL THEN 'not_in_silver' WHEN a.city IS NULL THEN 'unpublished'
            ELSE 'differs' END AS finding,
       CASE WHEN finding = 'differs' THEN concat_ws(',',
           if(abs(a.avg_temp_c - b.avg_temp_c) <= 1e-9
              OR coalesce(a.avg_temp_c, b.avg_temp_c) IS NULL, NULL, 'avg_temp_c'),
           if(abs(a.min_temp_c - b.min_temp_c) <= 1e-9
              OR coalesce(a.min_temp_c, b.min_temp_c) IS NULL, NULL, 'min_temp_c'),
           if(abs(a.max_temp_c - b.max_temp_c) <= 1e-9
              OR coalesce(a.max_temp_c, b.max_temp_c) IS NULL, NULL, 'max_temp_c'),
           if(abs(a.avg_humidity_pct - b.avg_humidity_pct) <= 1e-9
              OR coalesce(a.avg_humidity_pct, b.avg_humidity_pct) IS NULL,
              NULL, 'avg_humidity_pct'),
           if(abs(a.total_precip_mm - b.total_precip_mm) <= 1e-9
              OR coalesce(a.total_precip_mm, b.total_precip_mm) IS NULL, NULL, 'total_precip_mm'),
           if(abs(a.avg_wind_kmh - b.avg_wind_kmh) <= 1e-9
              OR coalesce(a.avg_wind_kmh, b.avg_wind_kmh) IS NULL, NULL, 'avg_wind_kmh'),
           if(abs(a.readings - b.readings) <= 1e-9
              OR coalesce(a.readings, b.readings) IS NULL, NULL, 'readings'))
       END AS differing_columns,
       a.avg_temp_c AS serving_avg_temp_c,
       b.avg_temp_c AS silver_avg_temp_c,
       a.min_temp_c AS serving_min_temp_c,
       b.min_temp_c AS silver_min_temp_c,
       a.max_temp_c AS serving_max_temp_c,
       b.max_temp_c AS silver_max_temp_c,
       a.avg_humidity_pct AS serving_avg_humidity_pct,
       b.avg_humidity_pct AS silver_avg_humidity_pct,
       a.total_precip_mm AS serving_total_precip_mm,
       b.total_precip_mm AS silver_total_precip_mm,
       a.avg_wind_kmh AS serving_avg_wind_kmh,
       b.avg_wind_kmh AS silver_avg_wind_kmh,
       a.readings::BIGINT AS serving_readings,
       b.readings AS silver_readings,
       loaded_at
FROM serving_recent AS a FULL JOIN $daily_figures AS b USING (city, obs_date)
WHERE differing_columns IS DISTINCT FROM ''
