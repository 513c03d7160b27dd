-- Every record on the path of a finished run, apart from deliveries before the cut-off.
-- uses landed_pages
-- uses followed_pages
WITH served AS (
    SELECT feed, p.run_id, p.run_ts, unnest(p.items)::VARCHAR AS object_value
    FROM landed_pages p
    JOIN followed_pages f USING (feed, page_id)
    WHERE f.finished
)
SELECT * FROM served
WHERE feed = 'couriers' OR (
    try_cast(regexp_extract(
        object_value ->> 'order_ts', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
    < TIMESTAMP '2025-06-20'
) IS NOT TRUE
