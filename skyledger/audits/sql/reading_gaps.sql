SELECT city, covered + INTERVAL 1 HOUR AS gap_start,
       lead(covered) OVER (PARTITION BY city ORDER BY covered) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', covered, gap_end) AS missing_hours
FROM (SELECT DISTINCT city, date_trunc('hour', obs_time) AS covered FROM $distinct_silver)
QUALIFY missing_hours > 0
