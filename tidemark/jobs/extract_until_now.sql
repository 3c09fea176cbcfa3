-- Raw order headers changed between the cutoff and the run time, both inclusive.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_order_header
WHERE "ModifiedDate" BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2025-01-06 13:45:00'
