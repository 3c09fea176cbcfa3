-- Rows kept, updated, unchanged and inserted by run 2 per staging table.
SELECT * FROM (
WITH run1 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "RevisionNumber" AS "revision_number",
    "OrderDate" AS "order_date",
    "DueDate" AS "due_date",
    "ShipDate" AS "ship_date",
    "Status" AS "status",
    "OnlineOrderFlag" AS "online_order_flag",
    "SalesOrderNumber" AS "sales_order_number",
    "PurchaseOrderNumber" AS "purchase_order_number",
    "AccountNumber" AS "account_number",
    "CustomerID" AS "customer_id",
    "SalesPersonID" AS "sales_person_id",
    "TerritoryID" AS "territory_id",
    "BillToAddressID" AS "bill_to_address_id",
    "ShipToAddressID" AS "ship_to_address_id",
    "ShipMethodID" AS "ship_method_id",
    "CreditCardID" AS "credit_card_id",
    "CreditCardApprovalCode" AS "credit_card_approval_code",
    "SubTotal" AS "sub_total",
    "TaxAmt" AS "tax_amt",
    "Freight" AS "freight",
    "TotalDue" AS "total_due",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_order_header
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "RevisionNumber" AS "revision_number",
    "OrderDate" AS "order_date",
    "DueDate" AS "due_date",
    "ShipDate" AS "ship_date",
    "Status" AS "status",
    "OnlineOrderFlag" AS "online_order_flag",
    "SalesOrderNumber" AS "sales_order_number",
    "PurchaseOrderNumber" AS "purchase_order_number",
    "AccountNumber" AS "account_number",
    "CustomerID" AS "customer_id",
    "SalesPersonID" AS "sales_person_id",
    "TerritoryID" AS "territory_id",
    "BillToAddressID" AS "bill_to_address_id",
    "ShipToAddressID" AS "ship_to_address_id",
    "ShipMethodID" AS "ship_method_id",
    "CreditCardID" AS "credit_card_id",
    "CreditCardApprovalCode" AS "credit_card_approval_code",
    "SubTotal" AS "sub_total",
    "TaxAmt" AS "tax_amt",
    "Freight" AS "freight",
    "TotalDue" AS "total_due",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_order_header
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1)
SELECT 'sales_order_header_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."sales_order_id" = r."sales_order_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" WHERE r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."revision_number" IS DISTINCT FROM b."revision_number" OR r."order_date" IS DISTINCT FROM b."order_date" OR r."due_date" IS DISTINCT FROM b."due_date" OR r."ship_date" IS DISTINCT FROM b."ship_date" OR r."status" IS DISTINCT FROM b."status" OR r."online_order_flag" IS DISTINCT FROM b."online_order_flag" OR r."sales_order_number" IS DISTINCT FROM b."sales_order_number" OR r."purchase_order_number" IS DISTINCT FROM b."purchase_order_number" OR r."account_number" IS DISTINCT FROM b."account_number" OR r."customer_id" IS DISTINCT FROM b."customer_id" OR r."sales_person_id" IS DISTINCT FROM b."sales_person_id" OR r."territory_id" IS DISTINCT FROM b."territory_id" OR r."bill_to_address_id" IS DISTINCT FROM b."bill_to_address_id" OR r."ship_to_address_id" IS DISTINCT FROM b."ship_to_address_id" OR r."ship_method_id" IS DISTINCT FROM b."ship_method_id" OR r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."credit_card_approval_code" IS DISTINCT FROM b."credit_card_approval_code" OR r."sub_total" IS DISTINCT FROM b."sub_total" OR r."tax_amt" IS DISTINCT FROM b."tax_amt" OR r."freight" IS DISTINCT FROM b."freight" OR r."total_due" IS DISTINCT FROM b."total_due" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" WHERE NOT (r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."revision_number" IS DISTINCT FROM b."revision_number" OR r."order_date" IS DISTINCT FROM b."order_date" OR r."due_date" IS DISTINCT FROM b."due_date" OR r."ship_date" IS DISTINCT FROM b."ship_date" OR r."status" IS DISTINCT FROM b."status" OR r."online_order_flag" IS DISTINCT FROM b."online_order_flag" OR r."sales_order_number" IS DISTINCT FROM b."sales_order_number" OR r."purchase_order_number" IS DISTINCT FROM b."purchase_order_number" OR r."account_number" IS DISTINCT FROM b."account_number" OR r."customer_id" IS DISTINCT FROM b."customer_id" OR r."sales_person_id" IS DISTINCT FROM b."sales_person_id" OR r."territory_id" IS DISTINCT FROM b."territory_id" OR r."bill_to_address_id" IS DISTINCT FROM b."bill_to_address_id" OR r."ship_to_address_id" IS DISTINCT FROM b."ship_to_address_id" OR r."ship_method_id" IS DISTINCT FROM b."ship_method_id" OR r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."credit_card_approval_code" IS DISTINCT FROM b."credit_card_approval_code" OR r."sub_total" IS DISTINCT FROM b."sub_total" OR r."tax_amt" IS DISTINCT FROM b."tax_amt" OR r."freight" IS DISTINCT FROM b."freight" OR r."total_due" IS DISTINCT FROM b."total_due" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."sales_order_id" = b."sales_order_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "SalesOrderDetailID" AS "sales_order_detail_id",
    "CarrierTrackingNumber" AS "carrier_tracking_number",
    "OrderQty" AS "order_qty",
    "ProductID" AS "product_id",
    "SpecialOfferID" AS "special_offer_id",
    "UnitPrice" AS "unit_price",
    "UnitPriceDiscount" AS "unit_price_discount",
    "LineTotal" AS "line_total",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_order_detail
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID", "SalesOrderDetailID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesOrderDetailID" DESC NULLS LAST, "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST, "LineTotal" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "SalesOrderDetailID" AS "sales_order_detail_id",
    "CarrierTrackingNumber" AS "carrier_tracking_number",
    "OrderQty" AS "order_qty",
    "ProductID" AS "product_id",
    "SpecialOfferID" AS "special_offer_id",
    "UnitPrice" AS "unit_price",
    "UnitPriceDiscount" AS "unit_price_discount",
    "LineTotal" AS "line_total",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_order_detail
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID", "SalesOrderDetailID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesOrderDetailID" DESC NULLS LAST, "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST, "LineTotal" DESC NULLS LAST) = 1)
SELECT 'sales_order_detail_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."sales_order_id" = r."sales_order_id" AND b."sales_order_detail_id" = r."sales_order_detail_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" AND b."sales_order_detail_id" = r."sales_order_detail_id" WHERE r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."sales_order_detail_id" IS DISTINCT FROM b."sales_order_detail_id" OR r."carrier_tracking_number" IS DISTINCT FROM b."carrier_tracking_number" OR r."order_qty" IS DISTINCT FROM b."order_qty" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."unit_price" IS DISTINCT FROM b."unit_price" OR r."unit_price_discount" IS DISTINCT FROM b."unit_price_discount" OR r."line_total" IS DISTINCT FROM b."line_total" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" AND b."sales_order_detail_id" = r."sales_order_detail_id" WHERE NOT (r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."sales_order_detail_id" IS DISTINCT FROM b."sales_order_detail_id" OR r."carrier_tracking_number" IS DISTINCT FROM b."carrier_tracking_number" OR r."order_qty" IS DISTINCT FROM b."order_qty" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."unit_price" IS DISTINCT FROM b."unit_price" OR r."unit_price_discount" IS DISTINCT FROM b."unit_price_discount" OR r."line_total" IS DISTINCT FROM b."line_total" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."sales_order_id" = b."sales_order_id" AND r."sales_order_detail_id" = b."sales_order_detail_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "SalesReasonID" AS "sales_reason_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_order_header_sales_reason
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID", "SalesReasonID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesReasonID" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SalesOrderID" AS "sales_order_id",
    "SalesReasonID" AS "sales_reason_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_order_header_sales_reason
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SalesOrderID", "SalesReasonID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesReasonID" DESC NULLS LAST) = 1)
SELECT 'sales_order_header_sales_reason_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."sales_order_id" = r."sales_order_id" AND b."sales_reason_id" = r."sales_reason_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" AND b."sales_reason_id" = r."sales_reason_id" WHERE r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."sales_reason_id" IS DISTINCT FROM b."sales_reason_id" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."sales_order_id" = r."sales_order_id" AND b."sales_reason_id" = r."sales_reason_id" WHERE NOT (r."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR r."sales_reason_id" IS DISTINCT FROM b."sales_reason_id" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."sales_order_id" = b."sales_order_id" AND r."sales_reason_id" = b."sales_reason_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "ShoppingCartItemID" AS "shopping_cart_item_id",
    "ShoppingCartID" AS "shopping_cart_id",
    "Quantity" AS "quantity",
    "ProductID" AS "product_id",
    "DateCreated" AS "date_created",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM shopping_cart_item
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "ShoppingCartItemID" DESC NULLS LAST, "ShoppingCartID" DESC NULLS LAST, "Quantity" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "DateCreated" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "ShoppingCartItemID" AS "shopping_cart_item_id",
    "ShoppingCartID" AS "shopping_cart_id",
    "Quantity" AS "quantity",
    "ProductID" AS "product_id",
    "DateCreated" AS "date_created",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM shopping_cart_item
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "ShoppingCartItemID" DESC NULLS LAST, "ShoppingCartID" DESC NULLS LAST, "Quantity" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "DateCreated" DESC NULLS LAST) = 1)
SELECT 'shopping_cart_item_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."shopping_cart_item_id" = r."shopping_cart_item_id" AND b."shopping_cart_id" = r."shopping_cart_id" AND b."date_created" = r."date_created" AND b."modified_date" = r."modified_date")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."shopping_cart_item_id" = r."shopping_cart_item_id" AND b."shopping_cart_id" = r."shopping_cart_id" AND b."date_created" = r."date_created" AND b."modified_date" = r."modified_date" WHERE r."shopping_cart_item_id" IS DISTINCT FROM b."shopping_cart_item_id" OR r."shopping_cart_id" IS DISTINCT FROM b."shopping_cart_id" OR r."quantity" IS DISTINCT FROM b."quantity" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."date_created" IS DISTINCT FROM b."date_created" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."shopping_cart_item_id" = r."shopping_cart_item_id" AND b."shopping_cart_id" = r."shopping_cart_id" AND b."date_created" = r."date_created" AND b."modified_date" = r."modified_date" WHERE NOT (r."shopping_cart_item_id" IS DISTINCT FROM b."shopping_cart_item_id" OR r."shopping_cart_id" IS DISTINCT FROM b."shopping_cart_id" OR r."quantity" IS DISTINCT FROM b."quantity" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."date_created" IS DISTINCT FROM b."date_created" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."shopping_cart_item_id" = b."shopping_cart_item_id" AND r."shopping_cart_id" = b."shopping_cart_id" AND r."date_created" = b."date_created" AND r."modified_date" = b."modified_date")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "CustomerID" AS "customer_id",
    "PersonID" AS "person_id",
    "StoreID" AS "store_id",
    "TerritoryID" AS "territory_id",
    "AccountNumber" AS "account_number",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_customer
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CustomerID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CustomerID" AS "customer_id",
    "PersonID" AS "person_id",
    "StoreID" AS "store_id",
    "TerritoryID" AS "territory_id",
    "AccountNumber" AS "account_number",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_customer
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CustomerID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST) = 1)
SELECT 'customer_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."customer_id" = r."customer_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."customer_id" = r."customer_id" WHERE r."customer_id" IS DISTINCT FROM b."customer_id" OR r."person_id" IS DISTINCT FROM b."person_id" OR r."store_id" IS DISTINCT FROM b."store_id" OR r."territory_id" IS DISTINCT FROM b."territory_id" OR r."account_number" IS DISTINCT FROM b."account_number" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."customer_id" = r."customer_id" WHERE NOT (r."customer_id" IS DISTINCT FROM b."customer_id" OR r."person_id" IS DISTINCT FROM b."person_id" OR r."store_id" IS DISTINCT FROM b."store_id" OR r."territory_id" IS DISTINCT FROM b."territory_id" OR r."account_number" IS DISTINCT FROM b."account_number" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."customer_id" = b."customer_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "CreditCardID" AS "credit_card_id",
    "CardType" AS "card_type",
    "CardNumber" AS "card_number",
    "ExpMonth" AS "exp_month",
    "ExpYear" AS "exp_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM credit_card
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CreditCardID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CardType" DESC NULLS LAST, "CardNumber" DESC NULLS LAST, "ExpMonth" DESC NULLS LAST, "ExpYear" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CreditCardID" AS "credit_card_id",
    "CardType" AS "card_type",
    "CardNumber" AS "card_number",
    "ExpMonth" AS "exp_month",
    "ExpYear" AS "exp_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM credit_card
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CreditCardID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CardType" DESC NULLS LAST, "CardNumber" DESC NULLS LAST, "ExpMonth" DESC NULLS LAST, "ExpYear" DESC NULLS LAST) = 1)
SELECT 'credit_card_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."credit_card_id" = r."credit_card_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."credit_card_id" = r."credit_card_id" WHERE r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."card_type" IS DISTINCT FROM b."card_type" OR r."card_number" IS DISTINCT FROM b."card_number" OR r."exp_month" IS DISTINCT FROM b."exp_month" OR r."exp_year" IS DISTINCT FROM b."exp_year" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."credit_card_id" = r."credit_card_id" WHERE NOT (r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."card_type" IS DISTINCT FROM b."card_type" OR r."card_number" IS DISTINCT FROM b."card_number" OR r."exp_month" IS DISTINCT FROM b."exp_month" OR r."exp_year" IS DISTINCT FROM b."exp_year" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."credit_card_id" = b."credit_card_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "CreditCardID" AS "credit_card_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM person_credit_card
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "CreditCardID" AS "credit_card_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM person_credit_card
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST) = 1)
SELECT 'person_credit_card_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."business_entity_id" = r."business_entity_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."business_entity_id" = r."business_entity_id" WHERE r."business_entity_id" IS DISTINCT FROM b."business_entity_id" OR r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."business_entity_id" = r."business_entity_id" WHERE NOT (r."business_entity_id" IS DISTINCT FROM b."business_entity_id" OR r."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."business_entity_id" = b."business_entity_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "Name" AS "name",
    "SalesPersonID" AS "sales_person_id",
    "Demographics" AS "demographics",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM store
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "Name" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "Demographics" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "Name" AS "name",
    "SalesPersonID" AS "sales_person_id",
    "Demographics" AS "demographics",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM store
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "Name" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "Demographics" DESC NULLS LAST) = 1)
SELECT 'store_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."business_entity_id" = r."business_entity_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."business_entity_id" = r."business_entity_id" WHERE r."business_entity_id" IS DISTINCT FROM b."business_entity_id" OR r."name" IS DISTINCT FROM b."name" OR r."sales_person_id" IS DISTINCT FROM b."sales_person_id" OR r."demographics" IS DISTINCT FROM b."demographics" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."business_entity_id" = r."business_entity_id" WHERE NOT (r."business_entity_id" IS DISTINCT FROM b."business_entity_id" OR r."name" IS DISTINCT FROM b."name" OR r."sales_person_id" IS DISTINCT FROM b."sales_person_id" OR r."demographics" IS DISTINCT FROM b."demographics" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."business_entity_id" = b."business_entity_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "TerritoryID" AS "territory_id",
    "Name" AS "name",
    "CountryRegionCode" AS "country_region_code",
    "Group" AS "group",
    "SalesYTD" AS "sales_ytd",
    "SalesLastYear" AS "sales_last_year",
    "CostYTD" AS "cost_ytd",
    "CostLastYear" AS "cost_last_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_territory
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "TerritoryID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "Name" DESC NULLS LAST, "CountryRegionCode" DESC NULLS LAST, "Group" DESC NULLS LAST, "SalesYTD" DESC NULLS LAST, "SalesLastYear" DESC NULLS LAST, "CostYTD" DESC NULLS LAST, "CostLastYear" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "TerritoryID" AS "territory_id",
    "Name" AS "name",
    "CountryRegionCode" AS "country_region_code",
    "Group" AS "group",
    "SalesYTD" AS "sales_ytd",
    "SalesLastYear" AS "sales_last_year",
    "CostYTD" AS "cost_ytd",
    "CostLastYear" AS "cost_last_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_territory
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "TerritoryID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "Name" DESC NULLS LAST, "CountryRegionCode" DESC NULLS LAST, "Group" DESC NULLS LAST, "SalesYTD" DESC NULLS LAST, "SalesLastYear" DESC NULLS LAST, "CostYTD" DESC NULLS LAST, "CostLastYear" DESC NULLS LAST) = 1)
SELECT 'sales_territory_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."territory_id" = r."territory_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."territory_id" = r."territory_id" WHERE r."territory_id" IS DISTINCT FROM b."territory_id" OR r."name" IS DISTINCT FROM b."name" OR r."country_region_code" IS DISTINCT FROM b."country_region_code" OR r."group" IS DISTINCT FROM b."group" OR r."sales_ytd" IS DISTINCT FROM b."sales_ytd" OR r."sales_last_year" IS DISTINCT FROM b."sales_last_year" OR r."cost_ytd" IS DISTINCT FROM b."cost_ytd" OR r."cost_last_year" IS DISTINCT FROM b."cost_last_year" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."territory_id" = r."territory_id" WHERE NOT (r."territory_id" IS DISTINCT FROM b."territory_id" OR r."name" IS DISTINCT FROM b."name" OR r."country_region_code" IS DISTINCT FROM b."country_region_code" OR r."group" IS DISTINCT FROM b."group" OR r."sales_ytd" IS DISTINCT FROM b."sales_ytd" OR r."sales_last_year" IS DISTINCT FROM b."sales_last_year" OR r."cost_ytd" IS DISTINCT FROM b."cost_ytd" OR r."cost_last_year" IS DISTINCT FROM b."cost_last_year" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."territory_id" = b."territory_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "Description" AS "description",
    "DiscountPct" AS "discount_pct",
    "Type" AS "type",
    "Category" AS "category",
    "StartDate" AS "start_date",
    "EndDate" AS "end_date",
    "MinQty" AS "min_qty",
    "MaxQty" AS "max_qty",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM special_offer
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "Description" DESC NULLS LAST, "DiscountPct" DESC NULLS LAST, "Type" DESC NULLS LAST, "Category" DESC NULLS LAST, "StartDate" DESC NULLS LAST, "EndDate" DESC NULLS LAST, "MinQty" DESC NULLS LAST, "MaxQty" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "Description" AS "description",
    "DiscountPct" AS "discount_pct",
    "Type" AS "type",
    "Category" AS "category",
    "StartDate" AS "start_date",
    "EndDate" AS "end_date",
    "MinQty" AS "min_qty",
    "MaxQty" AS "max_qty",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM special_offer
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "Description" DESC NULLS LAST, "DiscountPct" DESC NULLS LAST, "Type" DESC NULLS LAST, "Category" DESC NULLS LAST, "StartDate" DESC NULLS LAST, "EndDate" DESC NULLS LAST, "MinQty" DESC NULLS LAST, "MaxQty" DESC NULLS LAST) = 1)
SELECT 'special_offer_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."special_offer_id" = r."special_offer_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."special_offer_id" = r."special_offer_id" WHERE r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."description" IS DISTINCT FROM b."description" OR r."discount_pct" IS DISTINCT FROM b."discount_pct" OR r."type" IS DISTINCT FROM b."type" OR r."category" IS DISTINCT FROM b."category" OR r."start_date" IS DISTINCT FROM b."start_date" OR r."end_date" IS DISTINCT FROM b."end_date" OR r."min_qty" IS DISTINCT FROM b."min_qty" OR r."max_qty" IS DISTINCT FROM b."max_qty" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."special_offer_id" = r."special_offer_id" WHERE NOT (r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."description" IS DISTINCT FROM b."description" OR r."discount_pct" IS DISTINCT FROM b."discount_pct" OR r."type" IS DISTINCT FROM b."type" OR r."category" IS DISTINCT FROM b."category" OR r."start_date" IS DISTINCT FROM b."start_date" OR r."end_date" IS DISTINCT FROM b."end_date" OR r."min_qty" IS DISTINCT FROM b."min_qty" OR r."max_qty" IS DISTINCT FROM b."max_qty" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."special_offer_id" = b."special_offer_id")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "ProductID" AS "product_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM special_offer_product
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID", "ProductID", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "ProductID" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "ProductID" AS "product_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM special_offer_product
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID", "ProductID", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "ProductID" DESC NULLS LAST) = 1)
SELECT 'special_offer_product_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."special_offer_id" = r."special_offer_id" AND b."product_id" = r."product_id" AND b."modified_date" = r."modified_date")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."special_offer_id" = r."special_offer_id" AND b."product_id" = r."product_id" AND b."modified_date" = r."modified_date" WHERE r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."special_offer_id" = r."special_offer_id" AND b."product_id" = r."product_id" AND b."modified_date" = r."modified_date" WHERE NOT (r."special_offer_id" IS DISTINCT FROM b."special_offer_id" OR r."product_id" IS DISTINCT FROM b."product_id" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."special_offer_id" = b."special_offer_id" AND r."product_id" = b."product_id" AND r."modified_date" = b."modified_date")) AS inserted)
UNION ALL
SELECT * FROM (
WITH run1 AS (
  SELECT
    "CurrencyRateID" AS "currency_rate_id",
    "CurrencyRateDate" AS "currency_rate_date",
    "FromCurrencyCode" AS "from_currency_code",
    "ToCurrencyCode" AS "to_currency_code",
    "AverageRate" AS "average_rate",
    "EndOfDayRate" AS "end_of_day_rate",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM currency_rate
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CurrencyRateID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CurrencyRateID" DESC NULLS LAST, "CurrencyRateDate" DESC NULLS LAST, "FromCurrencyCode" DESC NULLS LAST, "ToCurrencyCode" DESC NULLS LAST, "AverageRate" DESC NULLS LAST, "EndOfDayRate" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CurrencyRateID" AS "currency_rate_id",
    "CurrencyRateDate" AS "currency_rate_date",
    "FromCurrencyCode" AS "from_currency_code",
    "ToCurrencyCode" AS "to_currency_code",
    "AverageRate" AS "average_rate",
    "EndOfDayRate" AS "end_of_day_rate",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM currency_rate
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CurrencyRateID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CurrencyRateID" DESC NULLS LAST, "CurrencyRateDate" DESC NULLS LAST, "FromCurrencyCode" DESC NULLS LAST, "ToCurrencyCode" DESC NULLS LAST, "AverageRate" DESC NULLS LAST, "EndOfDayRate" DESC NULLS LAST) = 1)
SELECT 'currency_rate_stg' AS staging_table,
  (SELECT count(*) FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."currency_rate_id" = r."currency_rate_id")) AS kept,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."currency_rate_id" = r."currency_rate_id" WHERE r."currency_rate_id" IS DISTINCT FROM b."currency_rate_id" OR r."currency_rate_date" IS DISTINCT FROM b."currency_rate_date" OR r."from_currency_code" IS DISTINCT FROM b."from_currency_code" OR r."to_currency_code" IS DISTINCT FROM b."to_currency_code" OR r."average_rate" IS DISTINCT FROM b."average_rate" OR r."end_of_day_rate" IS DISTINCT FROM b."end_of_day_rate" OR r."modified_date" IS DISTINCT FROM b."modified_date") AS updated,
  (SELECT count(*) FROM run1 r JOIN run2 b ON b."currency_rate_id" = r."currency_rate_id" WHERE NOT (r."currency_rate_id" IS DISTINCT FROM b."currency_rate_id" OR r."currency_rate_date" IS DISTINCT FROM b."currency_rate_date" OR r."from_currency_code" IS DISTINCT FROM b."from_currency_code" OR r."to_currency_code" IS DISTINCT FROM b."to_currency_code" OR r."average_rate" IS DISTINCT FROM b."average_rate" OR r."end_of_day_rate" IS DISTINCT FROM b."end_of_day_rate" OR r."modified_date" IS DISTINCT FROM b."modified_date")) AS unchanged,
  (SELECT count(*) FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."currency_rate_id" = b."currency_rate_id")) AS inserted)
