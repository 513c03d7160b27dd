-- The payable settlements of the core that one batch run leaves.
-- uses stage_couriers as api_couriers
-- uses stage_deliveries as api_deliveries
-- uses load_couriers as dm_couriers
-- uses load_deliveries as dm_deliveries
-- uses payable_settlements
SELECT c.courier_id AS courier_key, p.* EXCLUDE (courier_id, courier_name)
FROM payable_settlements p
JOIN dm_couriers c ON c.id::VARCHAR = p.courier_id
