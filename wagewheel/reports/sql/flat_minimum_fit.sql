-- The highest affordable flat minimum of each month, by bisection over whole cents.
-- uses priced_orders
WITH RECURSIVE orders AS MATERIALIZED (SELECT * FROM priced_orders WHERE total_sum IS NOT NULL),
search AS (
    SELECT DISTINCT settlement_year, settlement_month, 10000 AS low, 20001 AS high FROM orders
    UNION ALL
    SELECT settlement_year, settlement_month, if(fits, middle, low), if(fits, high, middle)
    FROM (
        SELECT settlement_year, settlement_month, low, high, (low + high) // 2 AS middle,
            sum(greatest(share, (low + high) // 2 * 0.01)) <= sum(order_pay) AS fits
        FROM search
        JOIN orders USING (settlement_year, settlement_month)
        WHERE high - low > 1
        GROUP BY ALL
    )
)
SELECT settlement_year, settlement_month, sum(order_pay)::DECIMAL(22, 4) AS current_pay,
    (low * 0.01)::DECIMAL(14, 2) AS flat_minimum,
    sum(greatest(share, low * 0.01))::DECIMAL(22, 4) AS flat_pay,
    count(*) FILTER (share < low * 0.01) AS orders_at_minimum
FROM search
JOIN orders USING (settlement_year, settlement_month)
WHERE high - low = 1
GROUP BY ALL
