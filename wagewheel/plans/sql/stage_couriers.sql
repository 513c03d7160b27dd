-- Courier staging after the landed pages. New ids are one of many right choices.
-- uses sightings
SELECT
    coalesce(id, coalesce(max(id) OVER (), 0) + row_number() OVER (ORDER BY object_value)) AS id,
    object_value,
    greatest(update_ts, seen) AS update_ts
FROM api_couriers
FULL JOIN (
    SELECT object_value, max(run_ts) AS seen FROM sightings WHERE feed = 'couriers' GROUP BY ALL
) USING (object_value)
