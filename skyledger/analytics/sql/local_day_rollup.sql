WITH offsets AS (
    SELECT city, floor(longitude / 15 + 0.5)::INT AS offset_hours
    FROM cities
    WHERE longitude BETWEEN -180 AND 180
), hourly AS (
    SELECT * REPLACE (obs_time + to_hours(offset_hours) AS obs_time)
    FROM $distinct_silver JOIN offsets USING (city)
)
SELECT city, obs_date AS local_date, offset_hours, days.* EXCLUDE (city, obs_date)
FROM $daily_figures AS days JOIN offsets USING (city)
