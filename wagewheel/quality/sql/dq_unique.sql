-- Repeated keys.
-- uses parse_couriers
-- uses valid_deliveries
WITH keys (rule_name, key_value) AS (
    SELECT 'dm_orders.order_key', order_key FROM dm_orders
    UNION ALL SELECT 'dm_couriers.courier_id', courier_id FROM dm_couriers
    UNION ALL SELECT 'dm_deliveries.order_id', order_id::VARCHAR FROM dm_deliveries
    UNION ALL SELECT 'dm_deliveries.delivery_id', delivery_id FROM dm_deliveries
    UNION ALL SELECT 'api_couriers._id', courier_key FROM parse_couriers
    UNION ALL SELECT 'api_deliveries.order_id', order_key FROM valid_deliveries
    UNION ALL
    SELECT 'dm_courier_ledger.period', concat_ws('/', courier_id, settlement_year, settlement_month)
    FROM dm_courier_ledger
)
SELECT *, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(key_value) > 1
