-- The orders of the settlements that are not payable.
-- uses settled_orders
-- uses courier_ledger
-- uses payable_settlements
SELECT order_id, o.courier_id, settlement_year, settlement_month, total_sum,
    CASE WHEN h.orders_total_sum + h.order_processing_fee + h.courier_order_sum
            + h.courier_tips_sum + h.courier_reward_sum IS NULL THEN 'null_value'
        ELSE 'negative_amount' END AS hold_reason,
    CASE WHEN total_sum IS NULL THEN 'unpriced' WHEN total_sum < 0 THEN 'negative' END AS fault
FROM settled_orders o
JOIN (FROM courier_ledger EXCEPT FROM payable_settlements) h
    USING (settlement_year, settlement_month)
WHERE h.courier_id = o.courier_id::VARCHAR
