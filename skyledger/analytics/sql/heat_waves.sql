WITH days AS (
    SELECT * FROM serving_daily WHERE max_temp_c BETWEEN -90 AND 60
), thresholds AS (
    SELECT city, list_sort(list(max_temp_c))[(9 * count(*) + 9) // 10] AS threshold_c
    FROM days
    GROUP BY city
    HAVING count(*) >= 30
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_count,
       threshold_c, max(max_temp_c) AS peak_c
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS wave
    FROM days JOIN thresholds USING (city)
    WHERE max_temp_c > threshold_c
)
GROUP BY city, threshold_c, wave
HAVING count(*) >= 3
