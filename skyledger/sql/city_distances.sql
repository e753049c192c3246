-- The great-circle distance between every two located cities, a city and itself included.
WITH located AS (
    SELECT city, radians(latitude) AS lat, radians(longitude) AS lon
    FROM cities
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.city, b.city AS other,
       2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
FROM located AS a, located AS b
