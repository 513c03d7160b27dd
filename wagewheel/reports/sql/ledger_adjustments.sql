-- The differences between the computed settlements and the stored ledger.
-- uses courier_ledger
-- uses payable_settlements
WITH unchanged AS (
    SELECT * EXCLUDE (courier_name) FROM courier_ledger
    INTERSECT
    SELECT * EXCLUDE (id, courier_name) FROM dm_courier_ledger
)
SELECT courier_id, settlement_year, settlement_month,
    CASE WHEN c.orders_count IS NULL THEN 'vanished'
        WHEN p.orders_count IS NULL THEN 'held_back'
        WHEN l.id IS NULL THEN 'new'
        ELSE 'changed' END AS status,
    l.courier_reward_sum AS stored_reward,
    c.courier_reward_sum AS computed_reward,
    CASE WHEN status <> 'held_back'
        THEN coalesce(computed_reward, 0)::DECIMAL(19, 2) - coalesce(stored_reward, 0)
    END::DECIMAL(20, 2) AS reward_delta
FROM courier_ledger c
LEFT JOIN payable_settlements p USING (courier_id, settlement_year, settlement_month)
FULL JOIN dm_courier_ledger l USING (courier_id, settlement_year, settlement_month)
ANTI JOIN unchanged USING (courier_id, settlement_year, settlement_month)
WHERE status <> 'vanished' OR (settlement_year, settlement_month) >= (2025, 6)
