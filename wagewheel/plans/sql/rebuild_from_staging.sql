-- The ledger made from all of staging alone.
-- uses rebuilt_couriers as dm_couriers
-- uses winning_payloads as dm_deliveries
-- uses payable_settlements
SELECT c.courier_id AS courier_key, p.* EXCLUDE (courier_id)
FROM payable_settlements p
JOIN dm_couriers c ON c.id::VARCHAR = p.courier_id
