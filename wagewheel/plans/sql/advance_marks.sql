-- Each load's mark before and after the rows that wait for it.
-- uses load_marks
WITH staged AS (
    SELECT 'load_couriers' AS loaded_by, update_ts FROM api_couriers
    UNION ALL
    SELECT 'load_deliveries', update_ts FROM api_deliveries
)
SELECT workflow_key, mark AS old_mark, count(update_ts) AS pending_rows,
    coalesce(max(update_ts), mark) AS new_mark,
    strftime(new_mark, '%Y-%m-%d %H:%M:%S.%f') AS new_mark_text
FROM load_marks
LEFT JOIN staged ON loaded_by = workflow_key AND update_ts > mark
GROUP BY workflow_key, mark
