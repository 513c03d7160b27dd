-- Each order's latest valid payload that names a known courier, whatever its age.
-- uses matched_payloads
SELECT * FROM matched_payloads
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, object_value DESC) = 1
