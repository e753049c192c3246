SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY round(distance_km * 1000), other))::INT
           AS neighbour_rank,
       other AS neighbour, distance_km
FROM $city_distances
WHERE distance_km <= 100 AND city != other
QUALIFY neighbour_rank <= 5
