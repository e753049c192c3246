-- The gold extract with its types restored; "fits" tells whether a row could be published.
SELECT * REPLACE (fits AND obs_date IS NOT NULL AND readings IS NOT NULL AS fits)
FROM (
    SELECT city,
           CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(obs_date AS DATE) END AS obs_date,
           numbers[1] AS avg_temp_c, numbers[2] AS min_temp_c, numbers[3] AS max_temp_c,
           numbers[4] AS avg_humidity_pct, numbers[5] AS total_precip_mm,
           numbers[6] AS avg_wind_kmh,
           CASE WHEN regexp_full_match(readings, '\s*[+-]?\d+\s*')
                THEN try_cast(readings AS INT) END AS readings,
           length(city) <= 64 AND list_count(numbers) = list_count(texts) AS fits, given
    FROM (
        SELECT city, obs_date, readings, gold_extract AS given,
               [avg_temp_c, min_temp_c, max_temp_c, avg_humidity_pct, total_precip_mm,
                avg_wind_kmh] AS texts,
               [if(isfinite(try_cast(item AS DOUBLE)), try_cast(item AS DOUBLE), NULL)
                FOR item IN texts] AS numbers
        FROM gold_extract
    )
)
