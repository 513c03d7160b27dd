-- Each month's pay under the four standard scenarios.
-- uses priced_orders
WITH repriced AS (
    SELECT *, [
        greatest(total_sum * [0.05, 0.07, 0.08, 0.10][t], [100, 150, 175, 200][t])
        FOR t IN [
            1 + (tenths >= 40)::INT + (tenths > 45)::INT + (tenths >= 49)::INT,
            [1, 1, 1, 2, 4][rate]
        ]
    ] AS other_pay
    FROM priced_orders
),
orders AS (
    SELECT *, unnest(['current', 'no_minimum', 'rounded_rating', 'own_rating']) AS scenario,
        unnest([order_pay, share] || other_pay) AS pay
    FROM repriced
),
months AS (
    SELECT scenario, settlement_year, settlement_month, courier_id,
        coalesce(sum(pay) FILTER (total_sum IS NOT NULL), 0) AS pay,
        coalesce(sum(order_pay), 0) AS current_pay
    FROM orders
    GROUP BY ALL
)
SELECT scenario, settlement_year, settlement_month, sum(pay)::DECIMAL(22, 4) AS pay_sum,
    sum(pay - current_pay)::DECIMAL(22, 4) AS pay_delta,
    count(*) FILTER (pay > current_pay) AS couriers_gaining,
    count(*) FILTER (pay < current_pay) AS couriers_losing
FROM months
GROUP BY ALL
