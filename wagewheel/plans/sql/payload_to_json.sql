-- Both staging tables as JSON, with equal rows merged.
-- uses staged_documents
SELECT feed, min(id) AS id, coalesce(migrated, object_value) AS object_value,
    max(update_ts) AS update_ts, migrated IS NOT NULL AS converted, count(*) AS merged_rows
FROM staged_documents
GROUP BY ALL
