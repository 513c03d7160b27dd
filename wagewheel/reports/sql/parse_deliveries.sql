-- The valid delivery payloads.
-- uses valid_deliveries
SELECT id, order_key, delivery_id, courier_key, rate, tip_sum, order_ts, delivery_ts, feed_sum,
    update_ts
FROM valid_deliveries
