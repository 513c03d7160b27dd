-- Moves between tiers from each month to the next.
-- uses priced_orders
WITH tiers AS (
    SELECT DISTINCT courier_id, make_date(settlement_year, settlement_month, 1) AS month, tier
    FROM priced_orders
    WHERE settlement_month BETWEEN 1 AND 12
)
SELECT year(month)::INT AS settlement_year, month(month)::INT AS settlement_month,
    coalesce(earlier.tier, 0) AS from_tier, coalesce(tiers.tier, 0) AS to_tier, count(*) AS couriers
FROM tiers
FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM tiers) AS earlier
    USING (courier_id, month)
WHERE month IN (SELECT month FROM tiers)
GROUP BY ALL
