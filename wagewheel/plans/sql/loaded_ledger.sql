-- The ledger under the feed's courier keys, after both loads and a refresh.
-- uses load_couriers as dm_couriers
-- uses load_deliveries as dm_deliveries
-- uses refresh_ledger
SELECT c.courier_id AS courier_key, l.* EXCLUDE (id, courier_id)
FROM refresh_ledger l
JOIN dm_couriers c ON c.id::VARCHAR = l.courier_id
