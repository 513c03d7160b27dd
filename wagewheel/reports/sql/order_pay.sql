-- The tier and pay of every settled order.
-- uses priced_orders
SELECT order_id, courier_id, settlement_year, settlement_month, total_sum, tier, order_pay,
    at_minimum, tip_sum
FROM priced_orders
