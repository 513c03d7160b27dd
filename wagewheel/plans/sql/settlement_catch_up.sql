-- The ledger after the whole job without marks, and the orders that lay behind them.
-- uses delivery_mark as starting_mark
-- uses stored_deliveries
-- uses rewound_marks as srv_wf_settings
-- uses settlement_run
-- uses stage_couriers as api_couriers
-- uses stage_deliveries as api_deliveries
-- uses load_couriers as dm_couriers
-- uses winning_payloads
-- uses order_totals
WITH caught_up AS (
    SELECT courier_key, settlement_year, settlement_month, count(*) AS orders
    FROM winning_payloads
    JOIN order_totals USING (order_id)
    ANTI JOIN stored_deliveries USING (order_id, courier_id, rate, tip_sum)
    WHERE update_ts <= (FROM starting_mark)
    GROUP BY ALL
)
SELECT l.*, coalesce(orders, 0) AS caught_up_orders
FROM settlement_run l
LEFT JOIN caught_up USING (courier_key, settlement_year, settlement_month)
