-- Rows landed per table by one extraction of all twelve tables with cutoff 2024-12-01.
SELECT 'sales_order_header' AS table_name, count(*) AS rows_extracted FROM sales_order_header WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'sales_order_detail' AS table_name, count(*) AS rows_extracted FROM sales_order_detail WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, count(*) AS rows_extracted FROM sales_order_header_sales_reason WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'shopping_cart_item' AS table_name, count(*) AS rows_extracted FROM shopping_cart_item WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'sales_customer' AS table_name, count(*) AS rows_extracted FROM sales_customer WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'credit_card' AS table_name, count(*) AS rows_extracted FROM credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'person_credit_card' AS table_name, count(*) AS rows_extracted FROM person_credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'store' AS table_name, count(*) AS rows_extracted FROM store WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'sales_territory' AS table_name, count(*) AS rows_extracted FROM sales_territory WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'special_offer' AS table_name, count(*) AS rows_extracted FROM special_offer WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'special_offer_product' AS table_name, count(*) AS rows_extracted FROM special_offer_product WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
UNION ALL
SELECT 'currency_rate' AS table_name, count(*) AS rows_extracted FROM currency_rate WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00'
