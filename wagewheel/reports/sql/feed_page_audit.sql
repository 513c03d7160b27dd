-- The pages that are not on the path of a finished run.
-- uses landed_pages
-- uses followed_pages
SELECT feed, page_id, p.run_id, p.page_offset,
    CASE WHEN p.records IS NULL THEN 'failed'
        WHEN EXISTS (
            FROM landed_pages e
            WHERE e.feed = p.feed AND e.run_id = p.run_id AND e.page_offset = p.page_offset
                AND e.page_id < p.page_id AND e.records IS NOT NULL
        ) THEN 'superseded'
        WHEN f.finished IS NULL THEN 'off_path'
        ELSE 'unfinished_run' END AS reason,
    p.records
FROM landed_pages p
LEFT JOIN followed_pages f USING (feed, page_id)
WHERE f.finished IS NOT TRUE
