-- The rewards of April to June 2026 that are payable both at mid-month and in full.
-- uses payable_settlements as whole_months
-- uses first_half_times as dm_timestamps
-- uses payable_settlements as first_halves
SELECT courier_id, settlement_year, settlement_month,
    h.courier_reward_sum AS mid_reward, w.courier_reward_sum AS final_reward
FROM first_halves h
JOIN whole_months w USING (courier_id, settlement_year, settlement_month)
WHERE settlement_year = 2026 AND settlement_month BETWEEN 4 AND 6
