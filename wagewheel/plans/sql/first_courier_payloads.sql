-- The courier payloads that a new warehouse stages after its initial mark.
-- uses sightings
SELECT row_number() OVER (ORDER BY object_value) AS id, object_value, max(run_ts) AS update_ts
FROM sightings
WHERE feed = 'couriers' AND run_ts > TIMESTAMP '2025-01-01'
GROUP BY object_value
