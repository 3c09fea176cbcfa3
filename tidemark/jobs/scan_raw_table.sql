-- The raw store table as written by an extraction with cutoff 2007-01-01.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date
FROM store
WHERE "ModifiedDate" >= TIMESTAMP '2007-01-01 00:00:00'
