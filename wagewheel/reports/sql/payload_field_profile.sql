-- The top-level fields of the readable payloads, by JSON type.
-- uses staged_documents
WITH fields AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM staged_documents)
SELECT feed, field_name,
    CASE json_type(doc, field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END AS value_type,
    count(*) AS payloads, min(update_ts) AS first_update_ts, max(update_ts) AS last_update_ts
FROM fields
GROUP BY ALL
