-- The courier's rating over the 168 hours up to each settled order.
-- uses settled_orders
WITH weeks AS (
    SELECT order_id, courier_id, order_ts, count(*) OVER week AS week_orders,
        (sum(rate) OVER week)::BIGINT AS week_rate_sum
    FROM settled_orders
    WINDOW week AS (
        PARTITION BY courier_id ORDER BY order_ts
        RANGE (INTERVAL 168 HOURS - INTERVAL 1 MICROSECOND) PRECEDING
    )
)
SELECT *,
    1 + (week_rate_sum >= 4 * week_orders)::INT + (2 * week_rate_sum > 9 * week_orders)::INT
        + (10 * week_rate_sum >= 49 * week_orders)::INT AS week_tier
FROM weeks
