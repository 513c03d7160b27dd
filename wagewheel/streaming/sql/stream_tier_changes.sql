-- The deliveries after which a month's running tier is another than before.
-- uses settled_orders
WITH running AS (
    SELECT delivery_row AS id, courier_id, settlement_year, settlement_month,
        count(*) OVER so_far AS n, sum(rate) OVER so_far AS rates
    FROM settled_orders
    WINDOW so_far AS (
        PARTITION BY courier_id, settlement_year, settlement_month ORDER BY delivery_row
    )
),
tiers AS (
    SELECT *,
        1 + (rates >= 4 * n)::INT + (2 * rates > 9 * n)::INT + (10 * rates >= 49 * n)::INT AS tier
    FROM running
)
SELECT id, courier_id, settlement_year, settlement_month, n AS orders_so_far,
    lag(tier) OVER (PARTITION BY courier_id, settlement_year, settlement_month ORDER BY id)
        AS from_tier,
    tier AS to_tier
FROM tiers
QUALIFY from_tier <> to_tier
