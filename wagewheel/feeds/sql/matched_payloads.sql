-- Every pair of a valid payload of a known courier and an order with its key.
-- uses valid_deliveries
SELECT p.*, o.id AS order_id, c.id AS courier_id
FROM valid_deliveries p
JOIN dm_couriers c ON c.courier_id = p.courier_key
JOIN dm_orders o USING (order_key)
