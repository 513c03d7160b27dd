-- Every record of every good delivery page.
-- uses landed_pages
SELECT page_id, page_offset + unnest(range(records)) AS record_offset, run_id,
    run_ts::DATE AS run_date, unnest(items)::VARCHAR AS payload
FROM landed_pages
WHERE feed = 'deliveries' AND records > 0
