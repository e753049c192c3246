-- One row per element of each response's time array; one without a place if there is none.
WITH bodies AS (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) AND NOT regexp_matches(
                    regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN json_extract(body, '$.hourly') END AS hourly
    FROM api_responses
), arrays AS (
    SELECT * EXCLUDE (hourly),
           coalesce(json_type(hourly, '$.time') = 'ARRAY', false) AS has_times,
           json_extract_string(hourly, '$.time[*]') AS times,
           json_extract(hourly, '$.temperature_2m[*]') AS t,
           json_extract(hourly, '$.relative_humidity_2m[*]') AS h,
           json_extract(hourly, '$.precipitation[*]') AS p,
           json_extract(hourly, '$.wind_speed_10m[*]') AS w
    FROM bodies
)
SELECT response_id, city, fetched_at, http_status, has_times, place,
       CASE WHEN regexp_full_match(times[place], '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?')
                 AND times[place] NOT LIKE '0000%'
            THEN try_strptime(times[place], '%Y-%m-%dT%H:%M') END AS obs_time,
       place <= least(len(t), len(h), len(p), len(w)) AS is_complete,
       try_cast(t[place]::VARCHAR AS DOUBLE) AS temperature_c,
       try_cast(h[place]::VARCHAR AS DOUBLE) AS humidity_pct,
       try_cast(p[place]::VARCHAR AS DOUBLE) AS precipitation_mm,
       try_cast(w[place]::VARCHAR AS DOUBLE) AS wind_speed_kmh
FROM (
    SELECT *, unnest(if(len(times) > 0, range(1, len(times) + 1), [NULL])) AS place
    FROM arrays
)
