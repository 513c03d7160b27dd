-- The deliveries after one uninterrupted run.
-- uses stage_couriers as api_couriers
-- uses stage_deliveries as api_deliveries
-- uses load_couriers as dm_couriers
-- uses load_deliveries
SELECT d.order_id, d.delivery_id, c.courier_id AS courier_key, d.rate, d.tip_sum
FROM load_deliveries d
LEFT JOIN dm_couriers c ON c.id = d.courier_id
