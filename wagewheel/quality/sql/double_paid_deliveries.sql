-- The settled orders whose delivery also belongs to a settled order with a lower id.
-- uses priced_orders
SELECT o.order_id, delivery_id, o.courier_id, o.settlement_year, o.settlement_month, o.order_pay,
    o.tip_sum, min(earlier.order_id) AS first_order_id
FROM priced_orders o
JOIN priced_orders earlier USING (delivery_id)
WHERE earlier.order_id < o.order_id
GROUP BY ALL
