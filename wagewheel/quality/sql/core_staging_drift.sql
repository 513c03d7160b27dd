-- Orders on which the core and the passed payloads disagree.
-- uses delivery_mark
-- uses winning_payloads
SELECT order_id,
    CASE WHEN d.id IS NULL THEN 'missing'
        WHEN w.id IS NULL THEN 'unbacked'
        WHEN (d.delivery_id, d.courier_id, d.rate, d.tip_sum)
            <> (w.delivery_id, w.courier_id, w.rate, w.tip_sum) THEN 'differs' END AS drift,
    d.courier_id AS core_courier_id, d.rate AS core_rate, d.tip_sum AS core_tip_sum,
    w.courier_id AS staged_courier_id, w.rate AS staged_rate, w.tip_sum AS staged_tip_sum
FROM winning_payloads w
FULL JOIN dm_deliveries d USING (order_id)
WHERE drift IS NOT NULL AND (w.id IS NULL OR w.update_ts <= (FROM delivery_mark))
