-- The totals of all sales lines per order.
SELECT order_id, count(*) AS lines_count, count(*) - count(total_sum) AS unpriced_lines,
    sum(total_sum)::DECIMAL(20, 2) AS total_sum
FROM fct_product_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
