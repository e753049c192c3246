WITH calendar AS (
    SELECT unnest(generate_series(min(obs_time)::DATE, max(obs_time)::DATE, INTERVAL 1 DAY))::DATE
               AS obs_date
    FROM $distinct_silver
), city_days AS (
    SELECT city, obs_time::DATE AS obs_date, count(DISTINCT hour(obs_time)) AS hours
    FROM $distinct_silver JOIN cities USING (city)
    GROUP BY ALL
)
SELECT obs_date, count(*) FILTER (hours = 24) AS complete_cities,
       count(*) FILTER (hours < 24) AS partial_cities,
       (SELECT count(*) FROM cities) - count(city) AS absent_cities,
       coalesce(sum(hours), 0) / (SELECT nullif(24 * count(*), 0) FROM cities) AS hour_coverage
FROM calendar LEFT JOIN city_days USING (obs_date)
GROUP BY obs_date
