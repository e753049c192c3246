WITH targets AS (
    SELECT trim(lower(strip_accents(city)), ' ') AS folded, min(city) AS listed_city
    FROM cities
    GROUP BY folded
    HAVING count(*) = 1
), matched AS (
    SELECT silver_readings.*,
           if(obs_time IS NULL OR city IN (SELECT city FROM cities), NULL, listed_city) AS new_city
    FROM silver_readings LEFT JOIN targets ON folded = trim(lower(strip_accents(city)), ' ')
), moved AS (
    SELECT coalesce(new_city, city) AS city, * EXCLUDE (city, new_city),
           if(new_city IS NULL, NULL, matched.city) AS former_city
    FROM matched
)
SELECT *
FROM moved
QUALIFY count(former_city) OVER (PARTITION BY city, obs_time) = 0 OR row_number() OVER (
    PARTITION BY city, obs_time
    ORDER BY ingested_at DESC NULLS LAST, temperature_c DESC NULLS LAST,
             humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
             wind_speed_kmh DESC NULLS LAST, former_city NULLS FIRST) = 1
