-- The times from six days before the day of the latest settled order.
-- uses settled_orders
SELECT *, (SELECT max(order_ts)::DATE - 6 FROM settled_orders) AS window_start
FROM dm_timestamps
WHERE ts >= window_start
