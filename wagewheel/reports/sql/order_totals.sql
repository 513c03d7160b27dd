-- The closed orders since the cut-off with the sums of their lines.
SELECT s.order_id, t.ts_year AS settlement_year, t.ts_month AS settlement_month,
    count(*) AS lines_count, sum(s.total_sum)::DECIMAL(20, 2) AS total_sum
FROM fct_product_sales s
JOIN dm_orders o ON o.id = s.order_id
JOIN dm_timestamps t ON t.id = o.timestamp_id
WHERE t.ts >= TIMESTAMP '2025-06-20' AND t.ts_year IS NOT NULL AND t.ts_month IS NOT NULL
    AND o.order_status = 'CLOSED'
GROUP BY ALL
