-- The rows of a refreshed ledger that the refresh has written.
-- uses refresh_ledger
-- uses payable_settlements
SELECT * EXCLUDE (id) FROM refresh_ledger
SEMI JOIN payable_settlements USING (courier_id, settlement_year, settlement_month)
