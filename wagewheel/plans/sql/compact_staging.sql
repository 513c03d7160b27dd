-- Delivery staging without the passed payloads for which a newer one exists.
-- uses delivery_mark
-- uses valid_deliveries
-- uses latest_deliveries
SELECT * FROM api_deliveries
WHERE update_ts > (FROM delivery_mark)
    OR id NOT IN (SELECT id FROM valid_deliveries)
    OR id IN (SELECT id FROM latest_deliveries)
