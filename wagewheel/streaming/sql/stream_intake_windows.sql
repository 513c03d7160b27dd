-- Delivery staging per quarter hour.
-- uses checked_deliveries
SELECT time_bucket(INTERVAL 15 MINUTES, update_ts) AS window_start, count(*) AS payloads,
    count(reason) AS invalid_payloads, count(*) FILTER (reason IS NULL AND rate < 4) AS low_ratings,
    coalesce(sum(tip_sum) FILTER (reason IS NULL), 0)::DECIMAL(20, 2) AS tips_sum
FROM checked_deliveries
GROUP BY ALL
