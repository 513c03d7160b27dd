-- The marks of the two loads.
SELECT workflow_key, coalesce(
    try_cast(regexp_extract(try(workflow_settings ->> 'last_update_ts'),
        '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP),
    TIMESTAMP '2025-01-01') AS mark
FROM (VALUES ('load_couriers'), ('load_deliveries')) AS loads (workflow_key)
LEFT JOIN srv_wf_settings USING (workflow_key)
