-- The times of May and June 2025, moved so that the cut-off drops none of them.
SELECT * REPLACE (TIMESTAMP '2025-06-20' AS ts)
FROM dm_timestamps
WHERE ts IS NOT NULL AND ts_year = 2025 AND ts_month IN (5, 6)
