-- Each possible temperature with the median of at least three other cities within 50 km.
WITH readings AS (SELECT * FROM $distinct_silver WHERE temperature_c BETWEEN -90 AND 60)
SELECT own.city, own.obs_time, own.temperature_c, count(*) AS neighbours,
       median(near.temperature_c) AS median_c,
       round(own.temperature_c - median(near.temperature_c), 6) AS deviation_c
FROM readings AS own
JOIN (SELECT * FROM $city_distances WHERE distance_km <= 50 AND city != other) USING (city)
JOIN readings AS near ON near.city = other AND near.obs_time = own.obs_time
GROUP BY own.city, own.obs_time, own.temperature_c
HAVING count(*) >= 3
