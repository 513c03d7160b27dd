-- The times on days 1 to 15 of a month.
SELECT * FROM dm_timestamps WHERE day(ts) <= 15
