WITH exported AS (
    SELECT * FROM $extracted_staging WHERE ingested_at > $landing_cursor
), revisions AS (
    SELECT * FROM $parsed_landed UNION ALL BY NAME SELECT * FROM exported
), hourly AS $checked_revisions, sent AS (
    SELECT * FROM $daily_figures
    WHERE NOT EXISTS (SELECT * FROM exported WHERE is_undecodable)
    QUALIFY bool_and(readings <= 24 AND length(city) <= 64) OVER ()
)
SELECT * FROM $published_serving
