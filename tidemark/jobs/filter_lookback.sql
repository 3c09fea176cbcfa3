-- Stores changed since midnight 30 days before 2025-01-06 13:45, that is since 2024-12-07.
SELECT * FROM store WHERE "ModifiedDate" >= TIMESTAMP '2024-12-07 00:00:00'
