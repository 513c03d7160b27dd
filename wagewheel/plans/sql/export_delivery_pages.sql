-- The extent of each exported page of 50 records, and the closing empty page.
-- uses valid_deliveries
WITH numbered AS (
    SELECT id, order_ts, row_number() OVER (ORDER BY order_ts, id) - 1 AS n
    FROM valid_deliveries
    WHERE order_ts >= TIMESTAMP '2025-06-20'
)
SELECT min(n) AS page_offset, count(*) AS records, max(n) + 1 AS next_offset,
    arg_min(id, n) AS first_id, arg_max(id, n) AS last_id,
    arg_min(order_ts, n) AS first_order_ts, arg_max(order_ts, n) AS last_order_ts
FROM numbered
GROUP BY n // 50
UNION ALL
SELECT count(*), 0, count(*), NULL, NULL, NULL, NULL FROM numbered
