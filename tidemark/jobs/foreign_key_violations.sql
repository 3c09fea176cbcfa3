-- Per reference between source tables: child rows and distinct values whose non-NULL reference has no parent.
WITH rel(relation, n, v) AS (
  SELECT 'sales_order_detail.SalesOrderID>sales_order_header.SalesOrderID', count(*), count(DISTINCT c."SalesOrderID")
  FROM sales_order_detail c WHERE c."SalesOrderID" IS NOT NULL AND c."SalesOrderID" NOT IN (SELECT "SalesOrderID" FROM sales_order_header WHERE "SalesOrderID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_header_sales_reason.SalesOrderID>sales_order_header.SalesOrderID', count(*), count(DISTINCT c."SalesOrderID")
  FROM sales_order_header_sales_reason c WHERE c."SalesOrderID" IS NOT NULL AND c."SalesOrderID" NOT IN (SELECT "SalesOrderID" FROM sales_order_header WHERE "SalesOrderID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_header.CustomerID>sales_customer.CustomerID', count(*), count(DISTINCT c."CustomerID")
  FROM sales_order_header c WHERE c."CustomerID" IS NOT NULL AND c."CustomerID" NOT IN (SELECT "CustomerID" FROM sales_customer WHERE "CustomerID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_header.CreditCardID>credit_card.CreditCardID', count(*), count(DISTINCT c."CreditCardID")
  FROM sales_order_header c WHERE c."CreditCardID" IS NOT NULL AND c."CreditCardID" NOT IN (SELECT "CreditCardID" FROM credit_card WHERE "CreditCardID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_header.CurrencyRateID>currency_rate.CurrencyRateID', count(*), count(DISTINCT c."CurrencyRateID")
  FROM sales_order_header c WHERE c."CurrencyRateID" IS NOT NULL AND c."CurrencyRateID" NOT IN (SELECT "CurrencyRateID" FROM currency_rate WHERE "CurrencyRateID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_header.TerritoryID>sales_territory.TerritoryID', count(*), count(DISTINCT c."TerritoryID")
  FROM sales_order_header c WHERE c."TerritoryID" IS NOT NULL AND c."TerritoryID" NOT IN (SELECT "TerritoryID" FROM sales_territory WHERE "TerritoryID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_customer.StoreID>store.BusinessEntityID', count(*), count(DISTINCT c."StoreID")
  FROM sales_customer c WHERE c."StoreID" IS NOT NULL AND c."StoreID" NOT IN (SELECT "BusinessEntityID" FROM store WHERE "BusinessEntityID" IS NOT NULL)
  UNION ALL
  SELECT 'sales_order_detail.SpecialOfferID>special_offer.SpecialOfferID', count(*), count(DISTINCT c."SpecialOfferID")
  FROM sales_order_detail c WHERE c."SpecialOfferID" IS NOT NULL AND c."SpecialOfferID" NOT IN (SELECT "SpecialOfferID" FROM special_offer WHERE "SpecialOfferID" IS NOT NULL)
  UNION ALL
  SELECT 'person_credit_card.CreditCardID>credit_card.CreditCardID', count(*), count(DISTINCT c."CreditCardID")
  FROM person_credit_card c WHERE c."CreditCardID" IS NOT NULL AND c."CreditCardID" NOT IN (SELECT "CreditCardID" FROM credit_card WHERE "CreditCardID" IS NOT NULL))
SELECT relation, n AS orphan_rows, v AS orphan_values FROM rel
