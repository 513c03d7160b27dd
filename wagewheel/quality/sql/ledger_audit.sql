-- The findings on each stored ledger row.
WITH findings AS (
    SELECT l.id, unnest([
        CASE WHEN abs(order_processing_fee - 0.25 * orders_total_sum) > 0.01 THEN 'fee' END,
        CASE WHEN abs(courier_reward_sum - 0.95 * (courier_order_sum + courier_tips_sum)) > 0.01
            THEN 'reward' END,
        CASE WHEN courier_order_sum < 100 * orders_count THEN 'below_minimum' END,
        CASE WHEN rate_avg < 1 OR rate_avg > 5 THEN 'rating' END,
        CASE WHEN c.courier_name <> l.courier_name THEN 'stale_name' END
    ]) AS finding, l.courier_id, settlement_year, settlement_month
    FROM dm_courier_ledger l
    LEFT JOIN dm_couriers c ON c.id::VARCHAR = l.courier_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
