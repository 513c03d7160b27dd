-- The order times that the dimension lacks. New ids are one of many right choices.
-- uses valid_deliveries
SELECT (SELECT coalesce(max(id), 0) FROM dm_timestamps) + row_number() OVER () AS id,
    ts, year(ts)::INT AS ts_year, month(ts)::INT AS ts_month
FROM (SELECT order_ts AS ts FROM valid_deliveries EXCEPT SELECT ts FROM dm_timestamps)
WHERE ts IS NOT NULL
