-- The daily summary of "hourly", which the using query defines.
-- Sums are kept in millionths, so that integer division rounds them exactly, half away from zero.
SELECT city, obs_date,
       (sign(t) * ((2 * abs(t) + tn * 10000) // (2 * tn * 10000)))::DOUBLE / 100 AS avg_temp_c,
       min_temp_c, max_temp_c,
       (sign(h) * ((2 * abs(h) + hn * 100000) // (2 * hn * 100000)))::DOUBLE / 10
           AS avg_humidity_pct,
       (sign(p) * ((2 * abs(p) + 10000) // 20000))::DOUBLE / 100 AS total_precip_mm,
       (sign(w) * ((2 * abs(w) + wn * 10000) // (2 * wn * 10000)))::DOUBLE / 100 AS avg_wind_kmh,
       readings
FROM (
    SELECT city, obs_time::DATE AS obs_date, count(*) AS readings,
           min(temperature_c) FILTER (isfinite(temperature_c)) AS min_temp_c,
           max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temp_c,
           sum(parts[1]) AS t, nullif(count(parts[1]), 0) AS tn,
           sum(parts[2]) AS h, nullif(count(parts[2]), 0) AS hn,
           sum(parts[3]) AS p,
           sum(parts[4]) AS w, nullif(count(parts[4]), 0) AS wn
    FROM (
        SELECT *, [try_cast(round(value * 1e6) AS HUGEINT)
                   FOR value IN [temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh]
                  ] AS parts
        FROM hourly
    )
    GROUP BY ALL
)
