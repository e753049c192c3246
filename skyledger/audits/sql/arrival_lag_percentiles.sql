SELECT city, len(lags) AS row_count,
       lags[(50 * len(lags) + 99) // 100] AS p50_seconds,
       lags[(95 * len(lags) + 99) // 100] AS p95_seconds,
       lags[(99 * len(lags) + 99) // 100] AS p99_seconds,
       lags[-1] AS max_seconds,
       len([wait FOR wait IN lags IF wait > 172800]) AS late_rows
FROM (
    SELECT city,
           list_sort(list(floor((epoch_us(landed_at) - epoch_us(obs_time)) / 1e6)::BIGINT)) AS lags
    FROM landed_readings
    GROUP BY city
)
