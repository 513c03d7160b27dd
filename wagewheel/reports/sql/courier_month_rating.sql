-- Each courier's monthly rating, and the top ratings that the next tier needs.
-- uses priced_orders
SELECT DISTINCT courier_id, settlement_year, settlement_month, n AS orders_count,
    rate_sum::BIGINT AS rate_sum, (tenths * 0.1)::DECIMAL(2, 1) AS rate_avg, tier,
    [4 * n - rate_sum, 9 * n - 2 * rate_sum + 1, 49 * n - 10 * rate_sum][tier]::BIGINT
        AS fives_needed
FROM priced_orders
