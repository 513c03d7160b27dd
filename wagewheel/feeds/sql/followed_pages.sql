-- The pages that each run's cursor visits, one step at a time.
-- uses landed_pages
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT feed, run_id, page_id, page_offset, records
    FROM landed_pages
    WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, run_id, page_offset ORDER BY page_id) = 1
),
steps AS (
    SELECT * FROM answers WHERE page_offset = 0
    UNION ALL
    SELECT a.*
    FROM steps s
    JOIN answers a
        ON a.feed = s.feed AND a.run_id = s.run_id AND a.page_offset = s.page_offset + s.records
    WHERE s.records > 0
)
SELECT *, bool_or(records = 0) OVER (PARTITION BY feed, run_id) AS finished FROM steps
