-- Every staged payload with its strings double-quoted: as `doc` if the loads can read it,
-- and as `migrated` if it is an object once None, True and False are translated.
WITH staged AS (
    SELECT 'couriers' AS feed, * FROM api_couriers
    UNION ALL BY NAME
    SELECT 'deliveries' AS feed, * FROM api_deliveries
),
tokenised AS (
    SELECT *, [
        CASE WHEN length(token) > 1 AND token[1] IN ('"', '''')
            THEN '"' || coalesce(array_to_string([
                CASE part WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE part END
                FOR part IN regexp_extract_all(token[2:-2], '(?s)\\.|[^\\"]+|"')
            ], ''), '') || '"'
            ELSE token END
        FOR token IN regexp_extract_all(
            object_value, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|\w+|.')
    ] AS tokens
    FROM staged
),
texts AS (
    SELECT *, array_to_string(tokens, '') AS quoted, array_to_string([
        CASE token WHEN 'None' THEN 'null' WHEN 'True' THEN 'true' WHEN 'False' THEN 'false'
            ELSE token END
        FOR token IN tokens
    ], '') AS translated
    FROM tokenised
)
SELECT feed, id, object_value, update_ts,
    CASE WHEN try(json_type(quoted)) = 'OBJECT' THEN quoted END AS doc,
    CASE WHEN try(json_type(translated)) = 'OBJECT' THEN json(translated)::VARCHAR END AS migrated
FROM texts
