-- Raw customers after two extractions: only the second window (since 2024-12-30) remains.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_customer
WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00'
