-- With a span of two days, each run of consecutive gap days is cut into pairs from its start.
WITH covered AS (
    SELECT *, lead(clock_hour) OVER (PARTITION BY city ORDER BY clock_hour) AS next_hour
    FROM (SELECT DISTINCT city, date_trunc('hour', obs_time) AS clock_hour FROM $distinct_silver)
), gap_days AS (
    SELECT city, missing::DATE AS gap_day, count(*) AS hours
    FROM (
        SELECT city,
               unnest(range(clock_hour + INTERVAL 1 HOUR, next_hour, INTERVAL 1 HOUR)) AS missing
        FROM covered
    )
    GROUP BY ALL
), runs AS (
    SELECT *, gap_day - (row_number() OVER (PARTITION BY city ORDER BY gap_day))::INT AS run
    FROM gap_days
), requests AS (
    SELECT city, min(gap_day) AS start_date, max(gap_day) AS end_date,
           sum(hours)::BIGINT AS missing_hours
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY city, run ORDER BY gap_day) - 1) // 2 AS pair
        FROM runs
    )
    GROUP BY city, run, pair
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY start_date) AS request_no,
       start_date, end_date, missing_hours, latitude, longitude
FROM requests LEFT JOIN cities USING (city)
