-- Per table: merge keys held by two or more rows, the rows in them, and rows repeating another whole row.
SELECT 'sales_order_header' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM sales_order_header GROUP BY "SalesOrderID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_order_header GROUP BY "SalesOrderID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM sales_order_header GROUP BY "SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "Status", "OnlineOrderFlag", "SalesOrderNumber", "PurchaseOrderNumber", "AccountNumber", "CustomerID", "SalesPersonID", "TerritoryID", "BillToAddressID", "ShipToAddressID", "ShipMethodID", "CreditCardID", "CreditCardApprovalCode", "CurrencyRateID", "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'sales_order_detail' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM sales_order_detail GROUP BY "SalesOrderID", "SalesOrderDetailID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_order_detail GROUP BY "SalesOrderID", "SalesOrderDetailID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM sales_order_detail GROUP BY "SalesOrderID", "SalesOrderDetailID", "CarrierTrackingNumber", "OrderQty", "ProductID", "SpecialOfferID", "UnitPrice", "UnitPriceDiscount", "LineTotal", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM sales_order_header_sales_reason GROUP BY "SalesOrderID", "SalesReasonID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_order_header_sales_reason GROUP BY "SalesOrderID", "SalesReasonID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM sales_order_header_sales_reason GROUP BY "SalesOrderID", "SalesReasonID", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'shopping_cart_item' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM shopping_cart_item GROUP BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shopping_cart_item GROUP BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shopping_cart_item GROUP BY "ShoppingCartItemID", "ShoppingCartID", "Quantity", "ProductID", "DateCreated", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'sales_customer' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM sales_customer GROUP BY "CustomerID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_customer GROUP BY "CustomerID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM sales_customer GROUP BY "CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'credit_card' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM credit_card GROUP BY "CreditCardID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM credit_card GROUP BY "CreditCardID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM credit_card GROUP BY "CreditCardID", "CardType", "CardNumber", "ExpMonth", "ExpYear", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'person_credit_card' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM person_credit_card GROUP BY "BusinessEntityID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM person_credit_card GROUP BY "BusinessEntityID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM person_credit_card GROUP BY "BusinessEntityID", "CreditCardID", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'store' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM store GROUP BY "BusinessEntityID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM store GROUP BY "BusinessEntityID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM store GROUP BY "BusinessEntityID", "Name", "SalesPersonID", "Demographics", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'sales_territory' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM sales_territory GROUP BY "TerritoryID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_territory GROUP BY "TerritoryID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM sales_territory GROUP BY "TerritoryID", "Name", "CountryRegionCode", "Group", "SalesYTD", "SalesLastYear", "CostYTD", "CostLastYear", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'special_offer' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM special_offer GROUP BY "SpecialOfferID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM special_offer GROUP BY "SpecialOfferID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM special_offer GROUP BY "SpecialOfferID", "Description", "DiscountPct", "Type", "Category", "StartDate", "EndDate", "MinQty", "MaxQty", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'special_offer_product' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM special_offer_product GROUP BY "SpecialOfferID", "ProductID", "ModifiedDate" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM special_offer_product GROUP BY "SpecialOfferID", "ProductID", "ModifiedDate" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM special_offer_product GROUP BY "SpecialOfferID", "ProductID", "rowguid", "ModifiedDate")) AS exact_repeat_rows
UNION ALL
SELECT 'currency_rate' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM currency_rate GROUP BY "CurrencyRateID" HAVING count(*) >= 2)) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM currency_rate GROUP BY "CurrencyRateID" HAVING count(*) >= 2)) AS rows_in_duplicates,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM currency_rate GROUP BY "CurrencyRateID", "CurrencyRateDate", "FromCurrencyCode", "ToCurrencyCode", "AverageRate", "EndOfDayRate", "ModifiedDate")) AS exact_repeat_rows
