-- Values outside their range, per column and payload field.
-- uses checked_deliveries
SELECT 'dm_deliveries' AS table_name, unnest(['rate', 'tip_sum']) AS column_name,
    unnest([count(rate), count(tip_sum)]) AS checked_rows,
    unnest([count(*) FILTER (rate NOT BETWEEN 1 AND 5), count(*) FILTER (tip_sum < 0)])
        AS violations
FROM dm_deliveries
UNION ALL
SELECT 'api_deliveries', unnest(['rate', 'tip_sum']), unnest([count(rate_text), count(tip_text)]),
    unnest([
        count(rate_text) FILTER (rate IS NULL),
        count(tip_text) FILTER (tip_sum IS NULL OR tip_sum < 0)
    ])
FROM checked_deliveries
UNION ALL
SELECT 'dm_courier_ledger',
    unnest(['orders_total_sum', 'order_processing_fee', 'courier_order_sum', 'courier_tips_sum',
        'courier_reward_sum']),
    count(*),
    unnest([
        count(*) FILTER (orders_total_sum < 0), count(*) FILTER (order_processing_fee < 0),
        count(*) FILTER (courier_order_sum < 0), count(*) FILTER (courier_tips_sum < 0),
        count(*) FILTER (courier_reward_sum < 0)
    ])
FROM dm_courier_ledger
