-- Order headers dated after the run time, with calendar days from the run date.
SELECT *, CAST(date_diff('day', DATE '2025-01-06', CAST("ModifiedDate" AS DATE)) AS INTEGER) AS days_ahead
FROM sales_order_header
WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00'
