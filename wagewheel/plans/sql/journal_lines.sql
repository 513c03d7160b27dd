-- The sales lines with the times at which they were stored.
SELECT * FROM sales_journal
