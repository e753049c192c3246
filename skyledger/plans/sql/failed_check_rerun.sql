WITH bronze AS (
    SELECT *, landed_at < '2024-03-08' AS is_early, unnest(if(is_early, [1, 2], [2])) AS run_no
    FROM $parsed_landed
), silver AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, city, obs_time) AS copies
    FROM bronze
    QUALIFY row_number() OVER (
        PARTITION BY run_no, city, obs_time
        ORDER BY ingested_at DESC, is_early DESC, temperature_c DESC NULLS LAST) = 1
), gold AS (
    SELECT run_no, sum(copies) AS copies, count(*) AS readings,
           count(*) FILTER (temperature_c IS NULL) AS missing,
           count(*) FILTER (temperature_c NOT BETWEEN -90 AND 60) AS impossible
    FROM silver
    GROUP BY run_no, city, obs_time::DATE
), steps AS (
    SELECT run_no,
           unnest([1, 2, 3]) AS step_no,
           unnest(['ingest', 'transform', 'aggregate']) AS step_name,
           unnest([coalesce(sum(copies), 0), sum(readings), count(readings)]) AS table_rows,
           unnest([count(copies) > 0,
                   sum(missing) * 20 < sum(readings) AND sum(impossible) = 0,
                   max(readings) <= 24]) AS passes
    FROM (VALUES (1), (2)) AS runs (run_no) LEFT JOIN gold USING (run_no)
    GROUP BY run_no
)
SELECT run_no, step_name,
       CASE WHEN bool_or(NOT passes) OVER earlier THEN 'skipped'
            WHEN passes THEN 'ok' ELSE 'failed' END AS outcome,
       CASE WHEN outcome != 'skipped' THEN table_rows::BIGINT END AS table_rows
FROM steps
WINDOW earlier AS (
    PARTITION BY run_no ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
