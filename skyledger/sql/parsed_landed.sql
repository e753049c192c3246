-- Every landed row with its four measures.
SELECT * FROM landed_readings LEFT JOIN $payload_measures USING (payload)
