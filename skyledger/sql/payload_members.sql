-- The top-level members of each payload object; of a repeated key, the last.
SELECT payload, key_name, json_type,
       CASE WHEN json_type = 'number' THEN try_cast(value::VARCHAR AS DOUBLE) END AS number
FROM (
    SELECT *,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(json_type(value)), 'null') END AS json_type
    FROM (
        SELECT payload, unnest(json_keys(object)) AS key_name,
               unnest(json_extract(object, '$.*')) AS value,
               generate_subscripts(json_keys(object), 1) AS place
        FROM (SELECT payload, CASE WHEN kind = 'OBJECT' THEN payload END AS object
              FROM $valid_payloads)
    )
    QUALIFY place = max(place) OVER (PARTITION BY payload, key_name)
)
