SELECT city, obs_date, avg_temp_c, count(*) OVER month_before AS baseline_days,
       avg(avg_temp_c) OVER month_before AS baseline_c, avg_temp_c - baseline_c AS anomaly_c,
       CASE WHEN min(avg_temp_c) OVER month_before < max(avg_temp_c) OVER month_before
            THEN anomaly_c / stddev_samp(avg_temp_c) OVER month_before END AS z_score
FROM serving_daily
WHERE avg_temp_c BETWEEN -90 AND 60
WINDOW month_before AS (
    PARTITION BY city ORDER BY obs_date
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 20
