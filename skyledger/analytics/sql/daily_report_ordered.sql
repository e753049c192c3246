SELECT row_number() OVER (ORDER BY city, obs_date) AS line_no, * EXCLUDE (loaded_at)
FROM serving_daily
