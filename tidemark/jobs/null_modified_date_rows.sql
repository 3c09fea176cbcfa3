-- Order lines without a change time.
SELECT * FROM sales_order_detail WHERE "ModifiedDate" IS NULL
