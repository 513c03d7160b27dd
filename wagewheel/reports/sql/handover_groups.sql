-- The couriers that each courier can reach through shared orders.
-- uses valid_deliveries
WITH RECURSIVE named AS (SELECT DISTINCT order_key, courier_key FROM valid_deliveries),
links AS MATERIALIZED (
    SELECT DISTINCT a.courier_key, b.courier_key AS partner
    FROM named a
    JOIN named b USING (order_key)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.courier_key, l.partner FROM reach r JOIN links l ON l.courier_key = r.partner
),
shared AS (
    SELECT courier_key, count(*) FILTER (couriers > 1) AS shared_orders
    FROM (SELECT *, count(*) OVER (PARTITION BY order_key) AS couriers FROM named)
    GROUP BY courier_key
)
SELECT courier_key, min(partner) AS group_key, count(*) AS group_size, shared_orders
FROM reach
JOIN shared USING (courier_key)
GROUP BY ALL
