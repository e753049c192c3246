SELECT sent.city, sent.obs_date,
       CASE WHEN NOT fits THEN 'invalid' WHEN loaded_at IS NULL THEN 'insert' ELSE 'update' END
           AS change_kind,
       concat_ws(',',
           if(sent.avg_temp_c IS DISTINCT FROM stored.avg_temp_c, 'avg_temp_c', NULL),
           if(sent.min_temp_c IS DISTINCT FROM stored.min_temp_c, 'min_temp_c', NULL),
           if(sent.max_temp_c IS DISTINCT FROM stored.max_temp_c, 'max_temp_c', NULL),
           if(sent.avg_humidity_pct IS DISTINCT FROM stored.avg_humidity_pct,
              'avg_humidity_pct', NULL),
           if(sent.total_precip_mm IS DISTINCT FROM stored.total_precip_mm,
              'total_precip_mm', NULL),
           if(sent.avg_wind_kmh IS DISTINCT FROM stored.avg_wind_kmh, 'avg_wind_kmh', NULL),
           if(sent.readings IS DISTINCT FROM stored.readings, 'readings', NULL)) AS changed_columns,
       nullif(concat_ws('; ', if(length(sent.city) > 64, 'city is too long', NULL),
           if(sent.obs_date IS NULL,
              'obs_date is malformed: ' || given.obs_date, NULL),
           if(sent.avg_temp_c IS NULL,
              'avg_temp_c is malformed: ' || given.avg_temp_c, NULL),
           if(sent.min_temp_c IS NULL,
              'min_temp_c is malformed: ' || given.min_temp_c, NULL),
           if(sent.max_temp_c IS NULL,
              'max_temp_c is malformed: ' || given.max_temp_c, NULL),
           if(sent.avg_humidity_pct IS NULL,
              'avg_humidity_pct is malformed: ' || given.avg_humidity_pct, NULL),
           if(sent.total_precip_mm IS NULL,
              'total_precip_mm is malformed: ' || given.total_precip_mm, NULL),
           if(sent.avg_wind_kmh IS NULL,
              'avg_wind_kmh is malformed: ' || given.avg_wind_kmh, NULL),
           if(sent.readings IS NULL,
              'readings is malformed: ' || given.readings, NULL)), '') AS problems
FROM $converted_extract AS sent LEFT JOIN serving_daily AS stored USING (city, obs_date)
WHERE change_kind != 'update' OR changed_columns != ''
