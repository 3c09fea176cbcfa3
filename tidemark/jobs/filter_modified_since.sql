-- Order headers changed at or after 2024-12-30 06:00:00.
SELECT * FROM sales_order_header WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 06:00:00'
