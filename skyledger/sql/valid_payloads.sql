-- The distinct landed and staged payloads that are strictly valid JSON.
-- DuckDB's parser also takes trailing commas, NaN and infinities, so those are ruled out here.
SELECT payload, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind
FROM (SELECT payload FROM landed_readings UNION SELECT try(decode(payload)) FROM staged_readings)
WHERE json_valid(payload)
  AND NOT regexp_matches(
      regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
