-- The ledger with May and June 2025 computed in full.
-- uses backfilled_times as dm_timestamps
-- uses payable_settlements
SELECT * FROM payable_settlements
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM dm_courier_ledger
WHERE NOT (settlement_year = 2025 AND settlement_month IN (5, 6))
