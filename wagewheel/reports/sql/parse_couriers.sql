-- The valid courier payloads.
-- uses checked_couriers
SELECT id, courier_key, courier_name, update_ts FROM checked_couriers WHERE reason IS NULL
