-- The invalid payloads of both feeds.
-- uses checked_couriers
-- uses checked_deliveries
SELECT 'couriers' AS feed, id, reason, object_value, update_ts
FROM checked_couriers WHERE reason IS NOT NULL
UNION ALL
SELECT 'deliveries', id, reason, object_value, update_ts
FROM checked_deliveries WHERE reason IS NOT NULL
