-- The couriers on whom the landed feed and the dimension disagree.
-- uses sightings
WITH roster AS (
    SELECT object_value ->> '_id' AS courier_key, object_value ->> 'name' AS feed_name,
        run_ts AS last_seen
    FROM sightings
    WHERE feed = 'couriers' AND courier_key IS NOT NULL AND feed_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY courier_key ORDER BY run_ts DESC, object_value DESC) = 1
)
SELECT courier_key,
    CASE WHEN core_name IS NULL THEN 'new'
        WHEN feed_name IS NULL THEN 'absent'
        WHEN feed_name <> core_name THEN 'renamed' END AS difference,
    feed_name, core_name, last_seen
FROM roster
FULL JOIN (SELECT courier_id AS courier_key, courier_name AS core_name FROM dm_couriers)
    USING (courier_key)
WHERE difference IS NOT NULL
