SELECT city, latitude, longitude,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       http_status, body
FROM cities
LEFT JOIN (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (city)
