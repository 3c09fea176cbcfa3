-- Rows of the daily run and staged rows per source table: one for each whole key, and for keys with a NULL part one for each run that loads them.
SELECT 'sales.CreditCard' AS source_table, 'credit_card_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("CreditCardID", 1)) FILTER (WHERE NOT ("CreditCardID" IS NULL))
  + count(DISTINCT ("CreditCardID", 1)) FILTER (WHERE ("CreditCardID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("CreditCardID", 1)) FILTER (WHERE ("CreditCardID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM credit_card WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.CurrencyRate' AS source_table, 'currency_rate_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("CurrencyRateID", 1)) FILTER (WHERE NOT ("CurrencyRateID" IS NULL))
  + count(DISTINCT ("CurrencyRateID", 1)) FILTER (WHERE ("CurrencyRateID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("CurrencyRateID", 1)) FILTER (WHERE ("CurrencyRateID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM currency_rate WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.Customer' AS source_table, 'customer_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("CustomerID", 1)) FILTER (WHERE NOT ("CustomerID" IS NULL))
  + count(DISTINCT ("CustomerID", 1)) FILTER (WHERE ("CustomerID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("CustomerID", 1)) FILTER (WHERE ("CustomerID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_customer WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.PersonCreditCard' AS source_table, 'person_credit_card_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE NOT ("BusinessEntityID" IS NULL))
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM person_credit_card WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesOrderDetail' AS source_table, 'sales_order_detail_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SalesOrderID", "SalesOrderDetailID", 1)) FILTER (WHERE NOT ("SalesOrderID" IS NULL OR "SalesOrderDetailID" IS NULL))
  + count(DISTINCT ("SalesOrderID", "SalesOrderDetailID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL OR "SalesOrderDetailID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SalesOrderID", "SalesOrderDetailID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL OR "SalesOrderDetailID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_order_detail WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesOrderHeader' AS source_table, 'sales_order_header_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SalesOrderID", 1)) FILTER (WHERE NOT ("SalesOrderID" IS NULL))
  + count(DISTINCT ("SalesOrderID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SalesOrderID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_order_header WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesOrderHeaderSalesReason' AS source_table, 'sales_order_header_sales_reason_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SalesOrderID", "SalesReasonID", 1)) FILTER (WHERE NOT ("SalesOrderID" IS NULL OR "SalesReasonID" IS NULL))
  + count(DISTINCT ("SalesOrderID", "SalesReasonID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL OR "SalesReasonID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SalesOrderID", "SalesReasonID", 1)) FILTER (WHERE ("SalesOrderID" IS NULL OR "SalesReasonID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_order_header_sales_reason WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesPerson' AS source_table, 'sales_person_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE NOT ("BusinessEntityID" IS NULL))
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_person WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesPersonQuotaHistory' AS source_table, 'sales_person_quota_history_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("BusinessEntityID", "QuotaDate", 1)) FILTER (WHERE NOT ("BusinessEntityID" IS NULL OR "QuotaDate" IS NULL))
  + count(DISTINCT ("BusinessEntityID", "QuotaDate", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL OR "QuotaDate" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("BusinessEntityID", "QuotaDate", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL OR "QuotaDate" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_person_quota_history WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesReason' AS source_table, 'sales_reason_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SalesReasonID", 1)) FILTER (WHERE NOT ("SalesReasonID" IS NULL))
  + count(DISTINCT ("SalesReasonID", 1)) FILTER (WHERE ("SalesReasonID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SalesReasonID", 1)) FILTER (WHERE ("SalesReasonID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_reason WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesTerritory' AS source_table, 'sales_territory_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("TerritoryID", 1)) FILTER (WHERE NOT ("TerritoryID" IS NULL))
  + count(DISTINCT ("TerritoryID", 1)) FILTER (WHERE ("TerritoryID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("TerritoryID", 1)) FILTER (WHERE ("TerritoryID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_territory WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SalesTerritoryHistory' AS source_table, 'sales_territory_history_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("BusinessEntityID", "TerritoryID", 1)) FILTER (WHERE NOT ("BusinessEntityID" IS NULL OR "TerritoryID" IS NULL))
  + count(DISTINCT ("BusinessEntityID", "TerritoryID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL OR "TerritoryID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("BusinessEntityID", "TerritoryID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL OR "TerritoryID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM sales_territory_history WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.ShoppingCartItem' AS source_table, 'shopping_cart_item_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate", 1)) FILTER (WHERE NOT ("ShoppingCartItemID" IS NULL OR "ShoppingCartID" IS NULL OR "DateCreated" IS NULL OR "ModifiedDate" IS NULL))
  + count(DISTINCT ("ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate", 1)) FILTER (WHERE ("ShoppingCartItemID" IS NULL OR "ShoppingCartID" IS NULL OR "DateCreated" IS NULL OR "ModifiedDate" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate", 1)) FILTER (WHERE ("ShoppingCartItemID" IS NULL OR "ShoppingCartID" IS NULL OR "DateCreated" IS NULL OR "ModifiedDate" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM shopping_cart_item WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SpecialOffer' AS source_table, 'special_offer_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SpecialOfferID", 1)) FILTER (WHERE NOT ("SpecialOfferID" IS NULL))
  + count(DISTINCT ("SpecialOfferID", 1)) FILTER (WHERE ("SpecialOfferID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SpecialOfferID", 1)) FILTER (WHERE ("SpecialOfferID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM special_offer WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.SpecialOfferProduct' AS source_table, 'special_offer_product_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("SpecialOfferID", "ProductID", "ModifiedDate", 1)) FILTER (WHERE NOT ("SpecialOfferID" IS NULL OR "ProductID" IS NULL OR "ModifiedDate" IS NULL))
  + count(DISTINCT ("SpecialOfferID", "ProductID", "ModifiedDate", 1)) FILTER (WHERE ("SpecialOfferID" IS NULL OR "ProductID" IS NULL OR "ModifiedDate" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("SpecialOfferID", "ProductID", "ModifiedDate", 1)) FILTER (WHERE ("SpecialOfferID" IS NULL OR "ProductID" IS NULL OR "ModifiedDate" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM special_offer_product WHERE "ModifiedDate" IS NOT NULL
UNION ALL
SELECT 'sales.Store' AS source_table, 'store_stg' AS staging_table,
  count(*) FILTER (WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS raw_rows,
  count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE NOT ("BusinessEntityID" IS NULL))
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" < TIMESTAMP '2025-01-01 00:00:00')
  + count(DISTINCT ("BusinessEntityID", 1)) FILTER (WHERE ("BusinessEntityID" IS NULL) AND "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00') AS staged_rows
FROM store WHERE "ModifiedDate" IS NOT NULL
