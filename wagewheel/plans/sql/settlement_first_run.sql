-- The ledger made from the landed pages alone.
-- uses first_courier_payloads as api_couriers
-- uses first_delivery_payloads as api_deliveries
-- uses rebuild_from_staging
SELECT * FROM rebuild_from_staging
