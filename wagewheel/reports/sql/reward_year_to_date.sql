-- Each ledger row with its year's running totals and the change from the month before.
SELECT l.courier_id, l.settlement_year, l.settlement_month, l.courier_reward_sum,
    (sum(l.orders_count) OVER so_far)::BIGINT AS ytd_orders,
    (sum(l.courier_tips_sum) OVER so_far)::DECIMAL(20, 2) AS ytd_tips,
    (sum(l.courier_reward_sum) OVER so_far)::DECIMAL(20, 2) AS ytd_reward,
    (l.courier_reward_sum - e.courier_reward_sum)::DECIMAL(20, 2) AS reward_change
FROM dm_courier_ledger l
LEFT JOIN dm_courier_ledger e
    ON e.courier_id = l.courier_id
    AND 12 * (l.settlement_year - e.settlement_year) + l.settlement_month - e.settlement_month = 1
    AND e.settlement_month BETWEEN 1 AND 12 AND l.settlement_month BETWEEN 1 AND 12
WINDOW so_far AS (PARTITION BY l.courier_id, l.settlement_year ORDER BY l.settlement_month)
