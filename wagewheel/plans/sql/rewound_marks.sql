-- A state in which both loads take all of staging.
SELECT unnest(['load_couriers', 'load_deliveries']) AS workflow_key,
    '{"last_update_ts": "0001-01-01 00:00:00"}' AS workflow_settings
