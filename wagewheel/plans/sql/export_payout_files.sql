-- The payable rewards under the feed's courier keys.
-- uses payable_settlements
SELECT c.courier_id AS courier_key, p.courier_name, settlement_year, settlement_month,
    orders_count, courier_reward_sum
FROM payable_settlements p
JOIN dm_couriers c ON c.id::VARCHAR = p.courier_id
