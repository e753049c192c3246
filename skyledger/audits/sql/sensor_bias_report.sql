WITH marked AS (
    SELECT *, sign(deviation_c) = sign(lag(deviation_c) OVER series)
              AND obs_time <= lag(obs_time) OVER series + INTERVAL 3 HOUR AS continues
    FROM $neighbour_medians
    WHERE abs(deviation_c) > 4
    WINDOW series AS (PARTITION BY city ORDER BY obs_time)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city ORDER BY obs_time) AS run_no
    FROM marked
)
SELECT city, min(obs_time) AS bias_start, max(obs_time) AS bias_end,
       count(DISTINCT date_trunc('hour', obs_time)) AS hours, avg(deviation_c) AS bias_c
FROM numbered
GROUP BY city, run_no
HAVING hours >= 12
