-- The orders for which a courier is paid.
-- uses order_totals
SELECT t.*, o.order_key, s.ts AS order_ts, d.id AS delivery_row, d.delivery_id, d.courier_id,
    d.rate, d.tip_sum, c.courier_name
FROM order_totals t
JOIN dm_orders o ON o.id = t.order_id
JOIN dm_timestamps s ON s.id = o.timestamp_id
JOIN dm_deliveries d USING (order_id)
JOIN dm_couriers c ON c.id = d.courier_id
