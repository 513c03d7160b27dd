-- Missing values per required column and payload field.
-- uses checked_couriers
-- uses checked_deliveries
WITH cells AS (
    SELECT 'dm_orders' AS table_name,
        unnest(['order_key', 'order_status', 'timestamp_id']) AS column_name,
        unnest([order_key IS NULL, order_status IS NULL, timestamp_id IS NULL]) AS broken
    FROM dm_orders
    UNION ALL
    SELECT 'dm_timestamps', unnest(['ts', 'ts_year', 'ts_month']),
        unnest([ts IS NULL, ts_year IS NULL, ts_month IS NULL])
    FROM dm_timestamps
    UNION ALL
    SELECT 'fct_product_sales', unnest(['order_id', 'total_sum']),
        unnest([order_id IS NULL, total_sum IS NULL])
    FROM fct_product_sales
    UNION ALL
    SELECT 'api_couriers', unnest(['_id', 'name']),
        unnest([courier_key IS NULL, courier_name IS NULL])
    FROM checked_couriers WHERE doc IS NOT NULL
    UNION ALL
    SELECT 'api_deliveries', unnest(['order_id', 'delivery_id', 'courier_id', 'rate', 'tip_sum']),
        unnest([order_key IS NULL, delivery_id IS NULL, courier_key IS NULL, rate_text IS NULL,
            tip_text IS NULL AND json_exists(doc, 'tip_sum')])
    FROM checked_deliveries WHERE doc IS NOT NULL
),
required AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('dm_orders', ['order_key', 'order_status', 'timestamp_id']),
        ('dm_timestamps', ['ts', 'ts_year', 'ts_month']),
        ('fct_product_sales', ['order_id', 'total_sum']),
        ('api_couriers', ['_id', 'name']),
        ('api_deliveries', ['order_id', 'delivery_id', 'courier_id', 'rate', 'tip_sum'])
    ) AS rules (table_name, names)
)
SELECT table_name, column_name, count(broken) AS checked_rows,
    count(*) FILTER (broken) AS violations
FROM required
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
