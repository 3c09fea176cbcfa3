-- Per table: latest change up to the run time, hours since it, future-dated and undated rows.
SELECT 'sales_order_header' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM sales_order_header
UNION ALL
SELECT 'sales_order_detail' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM sales_order_detail
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM sales_order_header_sales_reason
UNION ALL
SELECT 'shopping_cart_item' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM shopping_cart_item
UNION ALL
SELECT 'sales_customer' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM sales_customer
UNION ALL
SELECT 'credit_card' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM credit_card
UNION ALL
SELECT 'person_credit_card' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM person_credit_card
UNION ALL
SELECT 'store' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM store
UNION ALL
SELECT 'sales_territory' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM sales_territory
UNION ALL
SELECT 'special_offer' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM special_offer
UNION ALL
SELECT 'special_offer_product' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM special_offer_product
UNION ALL
SELECT 'currency_rate' AS table_name, max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00') AS latest_change,
  date_diff('microsecond', max("ModifiedDate") FILTER (WHERE "ModifiedDate" <= TIMESTAMP '2025-01-06 13:45:00'), TIMESTAMP '2025-01-06 13:45:00') / 3600000000.0 AS staleness_hours,
  count(*) FILTER (WHERE "ModifiedDate" > TIMESTAMP '2025-01-06 13:45:00') AS future_rows, count(*) FILTER (WHERE "ModifiedDate" IS NULL) AS undated_rows
FROM currency_rate
