-- Every staged courier payload with its fields and the reason why it is invalid, if it is.
-- uses staged_documents
SELECT id, object_value, update_ts, doc,
    doc ->> '_id' AS courier_key,
    doc ->> 'name' AS courier_name,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN courier_key IS NULL THEN 'missing_key'
        WHEN courier_name IS NULL THEN 'missing_name' END AS reason
FROM staged_documents
WHERE feed = 'couriers'
