-- The ledger after a refresh. New ids are one of many right choices.
-- uses payable_settlements
SELECT
    coalesce(l.id, (SELECT coalesce(max(id), 0) FROM dm_courier_ledger) + row_number() OVER ())
        AS id,
    p.* REPLACE (coalesce(l.courier_name, p.courier_name) AS courier_name)
FROM payable_settlements p
LEFT JOIN dm_courier_ledger l USING (courier_id, settlement_year, settlement_month)
UNION ALL BY NAME
SELECT * FROM dm_courier_ledger
ANTI JOIN payable_settlements USING (courier_id, settlement_year, settlement_month)
