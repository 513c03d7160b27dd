-- The closed orders that are neither settled nor before the cut-off.
-- uses settled_orders
SELECT o.id AS order_id, o.order_key,
    CASE WHEN t.ts IS NULL OR t.ts_year IS NULL OR t.ts_month IS NULL THEN 'no_time'
        WHEN NOT EXISTS (FROM fct_product_sales s WHERE s.order_id = o.id) THEN 'no_sales'
        WHEN NOT EXISTS (FROM dm_deliveries d WHERE d.order_id = o.id) THEN 'no_delivery'
        ELSE 'no_courier' END AS reason,
    (SELECT sum(total_sum) FROM fct_product_sales s WHERE s.order_id = o.id)::DECIMAL(20, 2)
        AS total_sum
FROM dm_orders o
LEFT JOIN dm_timestamps t ON t.id = o.timestamp_id
WHERE o.order_status = 'CLOSED' AND (t.ts IS NULL OR t.ts >= TIMESTAMP '2025-06-20')
    AND o.id NOT IN (SELECT order_id FROM settled_orders)
