WITH spelled AS (
    SELECT city, trim(lower(strip_accents(city)), ' ') AS folded_name,
           bool_or(layer = 'cities') AS configured,
           count(*) FILTER (layer = 'landed') AS landed_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows
    FROM (
        SELECT city, 'cities' AS layer FROM cities
        UNION ALL SELECT city, 'landed' FROM landed_readings
        UNION ALL SELECT city, 'silver' FROM silver_readings WHERE city IS NOT NULL
    )
    GROUP BY city
)
SELECT city, folded_name, count(*) OVER (PARTITION BY folded_name) AS spellings,
       configured, landed_rows, silver_rows
FROM spelled
QUALIFY spellings > 1
