-- The touched part of a full computation on the loaded core.
-- uses touched_months
-- uses load_deliveries as dm_deliveries
-- uses payable_settlements
SELECT * FROM payable_settlements
SEMI JOIN touched_months USING (courier_id, settlement_year, settlement_month)
