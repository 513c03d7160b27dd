-- The winning payloads of all staging that the core does not hold yet.
-- uses winning_payloads
SELECT order_id, delivery_id, courier_id, rate, tip_sum FROM winning_payloads
EXCEPT
SELECT order_id, delivery_id, courier_id, rate, tip_sum FROM dm_deliveries
