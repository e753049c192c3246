-- The cursor of the feed to the landing folder.
SELECT coalesce(max(last_loaded_at), TIMESTAMP '1970-01-02')
FROM export_cursors
WHERE feed_name = 'readings_to_landing'
