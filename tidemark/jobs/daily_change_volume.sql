-- Per table and calendar day of change: rows and distinct merge keys (NULL parts count as values).
SELECT 'sales_order_header' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("SalesOrderID",)) AS keys
FROM sales_order_header WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sales_order_detail' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("SalesOrderID", "SalesOrderDetailID",)) AS keys
FROM sales_order_detail WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("SalesOrderID", "SalesReasonID",)) AS keys
FROM sales_order_header_sales_reason WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'shopping_cart_item' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate",)) AS keys
FROM shopping_cart_item WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sales_customer' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("CustomerID",)) AS keys
FROM sales_customer WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'credit_card' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("CreditCardID",)) AS keys
FROM credit_card WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'person_credit_card' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("BusinessEntityID",)) AS keys
FROM person_credit_card WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'store' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("BusinessEntityID",)) AS keys
FROM store WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sales_territory' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("TerritoryID",)) AS keys
FROM sales_territory WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'special_offer' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("SpecialOfferID",)) AS keys
FROM special_offer WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'special_offer_product' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("SpecialOfferID", "ProductID", "ModifiedDate",)) AS keys
FROM special_offer_product WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'currency_rate' AS table_name, CAST("ModifiedDate" AS DATE) AS change_date, count(*) AS rows,
  count(DISTINCT ("CurrencyRateID",)) AS keys
FROM currency_rate WHERE "ModifiedDate" IS NOT NULL GROUP BY 2
