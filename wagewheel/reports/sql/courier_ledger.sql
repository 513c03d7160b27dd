-- The monthly settlements.
-- uses priced_orders
SELECT courier_id::VARCHAR AS courier_id, courier_name, settlement_year, settlement_month,
    count(*) AS orders_count,
    try_cast(sum(total_sum) AS DECIMAL(14, 2)) AS orders_total_sum,
    (max(tenths) * 0.1)::DECIMAL(2, 1) AS rate_avg,
    try_cast(round(0.25 * sum(total_sum), 2) AS DECIMAL(14, 2)) AS order_processing_fee,
    try_cast(round(sum(order_pay), 2) AS DECIMAL(14, 2)) AS courier_order_sum,
    try_cast(sum(tip_sum) AS DECIMAL(14, 2)) AS courier_tips_sum,
    try_cast(round(0.95 * (sum(order_pay) + sum(tip_sum)), 2) AS DECIMAL(14, 2))
        AS courier_reward_sum
FROM priced_orders
GROUP BY ALL
