-- Raw order lines of a backfill from 2007-01-01: every row with a change time.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_order_detail
WHERE "ModifiedDate" >= TIMESTAMP '2007-01-01 00:00:00'
