-- The settlements without a null column or a negative amount.
-- uses courier_ledger
SELECT * FROM courier_ledger WHERE COLUMNS('_sum$|_fee$') >= 0
