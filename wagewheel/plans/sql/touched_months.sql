-- The courier-months in which a delivery load changes who is paid what.
-- uses load_deliveries
-- uses order_totals
SELECT DISTINCT unnest([n.courier_id, o.courier_id])::VARCHAR AS courier_id,
    settlement_year, settlement_month
FROM load_deliveries n
LEFT JOIN dm_deliveries o USING (order_id)
JOIN order_totals USING (order_id)
WHERE (n.courier_id = o.courier_id AND n.rate = o.rate AND n.tip_sum = o.tip_sum) IS NOT TRUE
