-- The ten best-paid couriers of each month.
-- uses payable_settlements
SELECT settlement_year, settlement_month, courier_id, courier_name,
    (rank() OVER (month ORDER BY courier_reward_sum DESC))::INT AS reward_rank,
    rate_avg, courier_reward_sum,
    courier_reward_sum::DOUBLE / (sum(courier_reward_sum) OVER month)::DOUBLE AS reward_share
FROM payable_settlements
WINDOW month AS (PARTITION BY settlement_year, settlement_month)
QUALIFY reward_rank <= 10
