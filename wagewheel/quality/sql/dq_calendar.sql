-- Time rows with a missing or wrong year or month.
SELECT t.id AS timestamp_id, ts, ts_year, ts_month, year(ts)::INT AS true_year,
    month(ts)::INT AS true_month, count(o.id) AS closed_orders
FROM dm_timestamps t
LEFT JOIN dm_orders o ON o.timestamp_id = t.id AND o.order_status = 'CLOSED'
WHERE ts IS NULL OR ts_year IS DISTINCT FROM true_year OR ts_month IS DISTINCT FROM true_month
GROUP BY ALL
