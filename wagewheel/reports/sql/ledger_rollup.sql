-- The payable settlements by month, by year and overall.
-- uses payable_settlements
SELECT
    coalesce(printf('%d-%02d', settlement_year, settlement_month), settlement_year::VARCHAR, 'all')
        AS period,
    count(DISTINCT courier_id) AS couriers,
    sum(orders_count)::BIGINT AS orders_count,
    sum(COLUMNS('_sum$|_fee$'))::DECIMAL(20, 2),
    (sum(order_processing_fee) - sum(courier_order_sum))::DECIMAL(20, 2) AS fee_after_pay
FROM payable_settlements
GROUP BY ROLLUP (settlement_year, settlement_month)
HAVING count(*) > 0
