-- The deliveries before a load.
SELECT * FROM dm_deliveries
