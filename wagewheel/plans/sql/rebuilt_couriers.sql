-- The courier dimension made from all of staging alone.
-- uses checked_couriers
SELECT row_number() OVER (ORDER BY courier_key) AS id, courier_key AS courier_id,
    arg_max(courier_name, (update_ts, object_value)) AS courier_name
FROM checked_couriers
WHERE reason IS NULL
GROUP BY courier_key
