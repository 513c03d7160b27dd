-- Each settled order with its month's rating, its tier and its pay.
-- uses settled_orders
WITH rated AS (
    SELECT *, sum(rate) OVER month AS rate_sum, count(*) OVER month AS n
    FROM settled_orders
    WINDOW month AS (PARTITION BY courier_id, settlement_year, settlement_month)
)
SELECT *,
    1 + (rate_sum >= 4 * n)::INT + (2 * rate_sum > 9 * n)::INT + (10 * rate_sum >= 49 * n)::INT
        AS tier,
    ((20 * rate_sum + n) // (2 * n))::INT AS tenths,
    total_sum * [0.05, 0.07, 0.08, 0.10][tier] AS share,
    share < [100, 150, 175, 200][tier] AS at_minimum,
    if(at_minimum, [100, 150, 175, 200][tier], share)::DECIMAL(22, 4) AS order_pay
FROM rated
