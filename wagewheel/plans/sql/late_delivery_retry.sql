-- The deliveries behind the mark that could be loaded now and are not in the core.
-- uses delivery_mark
-- uses matched_payloads
SELECT order_id, delivery_id, courier_id, rate, tip_sum, id AS staging_id
FROM matched_payloads
ANTI JOIN dm_deliveries USING (order_id)
WHERE update_ts <= (FROM delivery_mark)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, object_value DESC) = 1
