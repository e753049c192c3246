WITH revisions AS (SELECT * FROM $parsed_landed WHERE landed_at < '2024-03-08')
SELECT * FROM $newest_revisions
