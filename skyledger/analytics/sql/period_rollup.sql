SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month_start) + 1] AS grain,
       city, month_start, count(*) AS city_days, coalesce(sum(weight), 0)::BIGINT AS readings,
       sum(avg_temp_c * weight) FILTER (avg_temp_c BETWEEN -90 AND 60)
           / sum(weight) FILTER (avg_temp_c BETWEEN -90 AND 60) AS avg_temp_c,
       min(min_temp_c) FILTER (min_temp_c BETWEEN -90 AND 60) AS min_temp_c,
       max(max_temp_c) FILTER (max_temp_c BETWEEN -90 AND 60) AS max_temp_c,
       sum(total_precip_mm) FILTER (isfinite(total_precip_mm)) AS total_precip_mm,
       count(*) FILTER (isfinite(total_precip_mm) AND total_precip_mm >= 1) AS wet_days
FROM (
    SELECT *, date_trunc('month', obs_date)::DATE AS month_start,
           CASE WHEN readings > 0 THEN readings END AS weight
    FROM serving_daily
)
GROUP BY CUBE (city, month_start)
HAVING count(*) > 0
