-- Raw customers changed at or after the greatest change time staged by a first run of rows before 2024-10-01.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM sales_customer
WHERE "ModifiedDate" >= (SELECT max("ModifiedDate") FROM sales_customer
                         WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00')
