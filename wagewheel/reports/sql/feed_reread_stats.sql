-- The records, distinct payloads and new payloads of each finished delivery run.
-- uses followed_pages
-- uses sightings
WITH seen AS (
    SELECT run_id, object_value,
        row_number() OVER (PARTITION BY object_value ORDER BY run_ts, run_id) = 1
            AND object_value NOT IN (SELECT object_value FROM api_deliveries) AS is_new
    FROM sightings
    WHERE feed = 'deliveries'
)
SELECT run_id, count(object_value) AS records, count(DISTINCT object_value) AS payloads,
    count(*) FILTER (is_new) AS new_payloads
FROM (SELECT DISTINCT run_id FROM followed_pages WHERE feed = 'deliveries' AND finished)
LEFT JOIN seen USING (run_id)
GROUP BY run_id
