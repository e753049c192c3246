SELECT city, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM landed_readings
GROUP BY city
QUALIFY estimated_rows * 100 >= total_rows
