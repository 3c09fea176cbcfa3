-- Raw order lines of the 7-day look-back from 2025-01-06 13:45: changed since 2024-12-30 00:00.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_order_detail
WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00'
