-- The courier dimension after a load. New ids are one of many right choices.
-- uses load_marks
-- uses checked_couriers
WITH winners AS (
    SELECT courier_key AS courier_id, arg_max(courier_name, (update_ts, object_value)) AS new_name
    FROM checked_couriers
    WHERE reason IS NULL
        AND update_ts > (SELECT mark FROM load_marks WHERE workflow_key = 'load_couriers')
    GROUP BY ALL
),
taken AS (
    SELECT id FROM dm_couriers
    UNION ALL
    SELECT try_cast(courier_id AS BIGINT) FROM dm_courier_ledger
    UNION ALL
    SELECT courier_id FROM dm_deliveries
)
SELECT
    coalesce(id, (SELECT coalesce(max(id), 0) FROM taken) + row_number() OVER (ORDER BY courier_id))
        AS id,
    courier_id,
    coalesce(new_name, courier_name) AS courier_name
FROM dm_couriers
FULL JOIN winners USING (courier_id)
