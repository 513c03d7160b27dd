-- Where each run's cursor stopped.
-- uses landed_pages
-- uses followed_pages
SELECT feed, run_id, coalesce(bool_or(finished), false) AS finished,
    count(*) FILTER (records > 0) AS pages,
    coalesce(max(page_offset + records), 0) AS last_offset
FROM (SELECT DISTINCT feed, run_id FROM landed_pages)
LEFT JOIN followed_pages USING (feed, run_id)
GROUP BY feed, run_id
