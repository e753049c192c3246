WITH RECURSIVE links AS MATERIALIZED (
    SELECT city, other FROM $city_distances WHERE distance_km <= 15
), connected AS (
    SELECT * FROM links
    UNION
    SELECT connected.city, links.other FROM connected JOIN links ON links.city = connected.other
)
SELECT *
FROM (SELECT city, min(other) AS area_name, count(*) AS area_size FROM connected GROUP BY city)
JOIN (SELECT city, count(*) - 1 AS links FROM links GROUP BY city) USING (city)
