-- Raw order headers: every source row changed at or after 2024-12-01, stamped with the run.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_order_header
WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
