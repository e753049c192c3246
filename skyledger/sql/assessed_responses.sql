-- Each response's outcome and its numbers of due and future hours.
SELECT response_id, city,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT has_times THEN 'bad_body'
            WHEN count(obs_time) < count(place) THEN 'bad_time'
            WHEN bool_or(obs_time <= fetched_at AND NOT is_complete) THEN 'short_series'
            WHEN bool_or(obs_time <= fetched_at) AND length(city) > 64 THEN 'long_city'
            ELSE 'ok' END AS outcome,
       count(*) FILTER (obs_time <= fetched_at) AS due,
       count(*) FILTER (obs_time > fetched_at) AS future
FROM $response_elements
GROUP BY response_id, city, http_status, has_times
