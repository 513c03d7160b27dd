-- Orders whose amount in the feed is not that of their sales lines.
-- uses latest_deliveries
SELECT o.id AS order_id, order_key, feed_sum, sum(s.total_sum)::DECIMAL(20, 2) AS sales_sum,
    (feed_sum - sales_sum)::DECIMAL(20, 2) AS difference
FROM latest_deliveries
JOIN dm_orders o USING (order_key)
LEFT JOIN fct_product_sales s ON s.order_id = o.id
GROUP BY o.id, order_key, feed_sum
HAVING difference IS DISTINCT FROM 0
