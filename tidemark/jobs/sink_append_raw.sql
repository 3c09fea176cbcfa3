-- Raw credit cards after two appended windows, each row once per window it falls in.
SELECT *, TIMESTAMP '2024-12-01 00:00:00' AS extract_date
FROM credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-11-01 00:00:00'
UNION ALL
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
