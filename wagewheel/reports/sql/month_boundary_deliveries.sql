-- The pay of orders that were delivered in another month than their settlement period.
-- uses priced_orders
-- uses latest_deliveries
SELECT settlement_year, settlement_month, year(delivery_ts)::INT AS delivery_year,
    month(delivery_ts)::INT AS delivery_month, count(*) AS orders_count,
    coalesce(sum(order_pay), 0)::DECIMAL(22, 4) AS pay_sum,
    sum(o.tip_sum)::DECIMAL(20, 2) AS tips_sum
FROM priced_orders o
JOIN latest_deliveries USING (order_key)
WHERE delivery_year <> settlement_year OR delivery_month <> settlement_month
GROUP BY ALL
