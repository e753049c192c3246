SELECT obs_date, category,
       (row_number() OVER (
           PARTITION BY obs_date, category
           ORDER BY if(category = 'coldest', measure_value, -measure_value), city))::INT AS place,
       city, measure_value
FROM (
    SELECT obs_date, city, unnest(['hottest', 'coldest', 'wettest', 'windiest']) AS category,
           unnest([max_temp_c, min_temp_c, total_precip_mm, avg_wind_kmh]) AS measure_value
    FROM serving_daily
)
WHERE if(category IN ('hottest', 'coldest'),
         measure_value BETWEEN -90 AND 60,
         isfinite(measure_value) AND measure_value > 0)
QUALIFY place <= 10
