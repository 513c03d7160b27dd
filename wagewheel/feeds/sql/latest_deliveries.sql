-- The latest valid payload of each order key.
-- uses valid_deliveries
SELECT * FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_value DESC) = 1
