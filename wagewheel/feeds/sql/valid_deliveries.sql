-- The valid delivery payloads with their text.
-- uses checked_deliveries
SELECT * EXCLUDE (doc, rate_text, tip_text, reason) FROM checked_deliveries WHERE reason IS NULL
