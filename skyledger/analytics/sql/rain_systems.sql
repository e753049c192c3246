WITH RECURSIVE wet AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY obs_time, city) AS id
    FROM $distinct_silver
    WHERE isfinite(precipitation_mm) AND precipitation_mm > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other_id
    FROM wet AS a
    JOIN (SELECT * FROM $city_distances WHERE distance_km <= 25) USING (city)
    JOIN wet AS b ON b.city = other AND abs(epoch(a.obs_time - b.obs_time)) <= 3600
), reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING min(other_id) = id
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (id) WHERE other_id > origin
)
SELECT arg_min(city, id) AS first_city, min(obs_time) AS start_time, max(obs_time) AS end_time,
       count(DISTINCT city) AS city_count, count(*) AS wet_readings,
       max(precipitation_mm) AS peak_mm
FROM wet JOIN (SELECT id, min(origin) AS system_id FROM reached GROUP BY id) USING (id)
GROUP BY system_id
