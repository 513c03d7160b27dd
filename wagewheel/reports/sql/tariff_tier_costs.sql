-- The cost of each tier per month.
-- uses priced_orders
SELECT settlement_year, settlement_month, tier, count(DISTINCT courier_id) AS couriers,
    count(*) AS orders_count, count(*) FILTER (at_minimum) AS orders_at_minimum,
    coalesce(sum(total_sum), 0)::DECIMAL(20, 2) AS orders_total_sum,
    coalesce(sum(order_pay), 0)::DECIMAL(22, 4) AS pay_sum,
    coalesce(sum(order_pay - share), 0)::DECIMAL(22, 4) AS top_up_sum
FROM priced_orders
GROUP BY ALL
