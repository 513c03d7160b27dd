-- The payable settlements that have a sales line from after the mark.
-- uses journal_lines as fct_product_sales
-- uses settled_orders
-- uses payable_settlements
WITH touched AS (
    SELECT courier_id::VARCHAR AS courier_id, settlement_year, settlement_month
    FROM settled_orders
    JOIN sales_journal USING (order_id)
    WHERE stored_ts > coalesce((
        SELECT try_cast(try(workflow_settings ->> 'last_update_ts') AS TIMESTAMP)
        FROM srv_wf_settings
        WHERE workflow_key = 'ledger_sales_corrections'
    ), TIMESTAMP '2026-10-01')
)
SELECT * FROM payable_settlements
SEMI JOIN touched USING (courier_id, settlement_year, settlement_month)
