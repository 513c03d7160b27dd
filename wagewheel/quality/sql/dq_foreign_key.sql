-- Values that point to nothing.
WITH orphans (rule_name, missing_key) AS (
    SELECT 'dm_deliveries.order_id', order_id::VARCHAR
    FROM dm_deliveries ANTI JOIN dm_orders o ON o.id = order_id
    UNION ALL
    SELECT 'fct_product_sales.order_id', order_id::VARCHAR
    FROM fct_product_sales ANTI JOIN dm_orders o ON o.id = order_id
    UNION ALL
    SELECT 'dm_deliveries.courier_id', d.courier_id::VARCHAR
    FROM dm_deliveries d ANTI JOIN dm_couriers c ON c.id = d.courier_id
    UNION ALL
    SELECT 'dm_orders.timestamp_id', timestamp_id::VARCHAR
    FROM dm_orders ANTI JOIN dm_timestamps t ON t.id = timestamp_id
    UNION ALL
    SELECT 'dm_courier_ledger.courier_id', l.courier_id
    FROM dm_courier_ledger l ANTI JOIN dm_couriers c ON c.id::VARCHAR = l.courier_id
)
SELECT *, count(*) AS referring_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
