WITH points AS (
    SELECT * FROM $response_elements WHERE http_status < 400 AND temperature_c BETWEEN -90 AND 60
), observations AS (
    SELECT city, obs_time, temperature_c AS observed_c
    FROM points
    WHERE obs_time <= fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY city, obs_time ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT ceil((epoch_us(obs_time) - epoch_us(fetched_at)) / 36e8)::BIGINT AS lead_hours,
       count(*) AS pairs, avg(temperature_c - observed_c) AS bias_c,
       avg(abs(temperature_c - observed_c)) AS mae_c,
       sqrt(avg(pow(temperature_c - observed_c, 2))) AS rmse_c
FROM points JOIN observations USING (city, obs_time)
WHERE obs_time > fetched_at
GROUP BY ALL
