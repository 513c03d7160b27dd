-- The ledger after the whole job.
-- uses stage_couriers as api_couriers
-- uses stage_deliveries as api_deliveries
-- uses loaded_ledger
SELECT * FROM loaded_ledger
