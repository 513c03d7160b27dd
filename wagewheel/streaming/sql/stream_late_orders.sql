-- Each order's latest match once both streams have ended.
-- uses winning_payloads
SELECT order_id, delivery_id, courier_id, rate, tip_sum, update_ts FROM winning_payloads
