-- The courier dimension after all payloads. New ids are one of many right choices.
-- uses rebuilt_couriers
SELECT coalesce(c.id, coalesce(max(c.id) OVER (), 0) + r.id) AS id, courier_id,
    coalesce(r.courier_name, c.courier_name) AS courier_name
FROM dm_couriers c
FULL JOIN rebuilt_couriers r USING (courier_id)
