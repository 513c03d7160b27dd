-- The most orders open at the moment when one of a courier's orders was placed, per month.
-- uses latest_deliveries
WITH trips AS (SELECT * FROM latest_deliveries WHERE delivery_ts > order_ts),
loads AS (
    SELECT t.id, courier_key, t.order_ts, count(*) AS open_orders
    FROM trips t
    JOIN trips other USING (courier_key)
    WHERE other.order_ts <= t.order_ts AND t.order_ts < other.delivery_ts
    GROUP BY ALL
)
SELECT courier_key, year(order_ts)::INT AS order_year, month(order_ts)::INT AS order_month,
    count(*) AS orders_count, max(open_orders) AS peak_open_orders
FROM loads
GROUP BY ALL
