-- The delivery table after a load. New ids are one of many right choices.
-- uses delivery_mark
-- uses matched_payloads
WITH winners AS (
    SELECT order_id, delivery_id, courier_id, rate, tip_sum
    FROM matched_payloads
    WHERE update_ts > (FROM delivery_mark)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, object_value DESC) = 1
)
SELECT
    coalesce(d.id, coalesce(max(d.id) OVER (), 0) + row_number() OVER (ORDER BY order_id)) AS id,
    order_id,
    coalesce(w.delivery_id, d.delivery_id) AS delivery_id,
    coalesce(w.courier_id, d.courier_id) AS courier_id,
    coalesce(w.rate, d.rate) AS rate,
    coalesce(w.tip_sum, d.tip_sum) AS tip_sum
FROM dm_deliveries d
FULL JOIN winners w USING (order_id)
