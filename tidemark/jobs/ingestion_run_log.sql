-- Loads recorded per table by two scheduled runs: the backfill of rows before 2024-10-01 and the
-- window since 2024-09-01; rows count the raw batch, the mark is its latest change not after the run.
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM sales_order_header WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM sales_order_header WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'sales_order_header' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'sales_order_header', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM sales_order_detail WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM sales_order_detail WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'sales_order_detail' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'sales_order_detail', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM sales_order_header_sales_reason WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM sales_order_header_sales_reason WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'sales_order_header_sales_reason' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'sales_order_header_sales_reason', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM shopping_cart_item WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM shopping_cart_item WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'shopping_cart_item' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'shopping_cart_item', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM sales_customer WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM sales_customer WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'sales_customer' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'sales_customer', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM credit_card WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'credit_card' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'credit_card', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM person_credit_card WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM person_credit_card WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'person_credit_card' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'person_credit_card', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM store WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM store WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'store' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'store', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM sales_territory WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM sales_territory WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'sales_territory' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'sales_territory', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM special_offer WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM special_offer WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'special_offer' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'special_offer', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM special_offer_product WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM special_offer_product WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'special_offer_product' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'special_offer_product', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
UNION ALL
SELECT * FROM (
  WITH r1 AS (SELECT count(*) AS n, max("ModifiedDate") AS m FROM currency_rate WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'),
       r2 AS (SELECT count(*) AS n, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS m FROM currency_rate WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00')
  SELECT 'currency_rate' AS table_name, TIMESTAMP '0001-01-01 00:00:00' AS cutoff, TIMESTAMP '2024-10-01 00:00:00' AS run_time, r1.n AS rows, r1.m AS high_water_mark, CASE WHEN r1.n > 0 THEN 'created' ELSE 'skipped' END AS action FROM r1
  UNION ALL
  SELECT 'currency_rate', TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-01-06 13:45:00', r2.n, r2.m, CASE WHEN r2.n = 0 THEN 'skipped' WHEN r1.n > 0 THEN 'merged' ELSE 'created' END FROM r1, r2)
