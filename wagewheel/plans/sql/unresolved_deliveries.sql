-- The valid payloads whose courier or order the core lacks.
-- uses delivery_mark
-- uses valid_deliveries
WITH judged AS (
    SELECT *,
        EXISTS (FROM dm_couriers c WHERE c.courier_id = p.courier_key) AS has_courier,
        EXISTS (FROM dm_orders o WHERE o.order_key = p.order_key) AS has_order
    FROM valid_deliveries p
)
SELECT id, order_key, courier_key, update_ts,
    CASE WHEN has_order THEN 'courier' WHEN has_courier THEN 'order' ELSE 'both' END AS missing,
    update_ts <= (FROM delivery_mark) AS behind_mark
FROM judged
WHERE NOT (has_courier AND has_order)
