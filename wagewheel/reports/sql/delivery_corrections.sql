-- The payloads that differ from the one before in courier, rating or tip.
-- uses valid_deliveries
SELECT id, order_key, update_ts,
    lag(courier_key) OVER history AS old_courier_key, courier_key,
    lag(rate) OVER history AS old_rate, rate,
    lag(tip_sum) OVER history AS old_tip_sum, tip_sum
FROM valid_deliveries
WINDOW history AS (PARTITION BY order_key ORDER BY update_ts, object_value)
QUALIFY old_courier_key <> courier_key OR old_rate <> rate OR old_tip_sum <> tip_sum
