WITH days AS (
    SELECT city, obs_date, unnest(['high', 'low']) AS record_kind,
           unnest([max_temp_c, min_temp_c]) AS temperature_c
    FROM serving_daily
), usable AS (
    SELECT * FROM days WHERE temperature_c BETWEEN -90 AND 60
), broken AS (
    SELECT *, if(record_kind = 'high', max(temperature_c) OVER earlier,
                 min(temperature_c) OVER earlier) AS previous_c
    FROM usable
    WINDOW earlier AS (
        PARTITION BY city, record_kind ORDER BY obs_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 30
        AND if(record_kind = 'high', temperature_c > previous_c, temperature_c < previous_c)
)
SELECT *
FROM broken
JOIN (
    SELECT city, record_kind, temperature_c AS previous_c, min(obs_date) AS previous_date
    FROM usable
    GROUP BY ALL
) USING (city, record_kind, previous_c)
