-- Each key of run 2's batch as insert, update or unchanged against the staged headers of run 1.
WITH staged AS (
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
batch AS (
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
SELECT b.sales_order_id,
  CASE WHEN s.sales_order_id IS NULL THEN 'insert' WHEN s."sales_order_id" IS DISTINCT FROM b."sales_order_id" OR s."revision_number" IS DISTINCT FROM b."revision_number" OR s."order_date" IS DISTINCT FROM b."order_date" OR s."due_date" IS DISTINCT FROM b."due_date" OR s."ship_date" IS DISTINCT FROM b."ship_date" OR s."status" IS DISTINCT FROM b."status" OR s."online_order_flag" IS DISTINCT FROM b."online_order_flag" OR s."sales_order_number" IS DISTINCT FROM b."sales_order_number" OR s."purchase_order_number" IS DISTINCT FROM b."purchase_order_number" OR s."account_number" IS DISTINCT FROM b."account_number" OR s."customer_id" IS DISTINCT FROM b."customer_id" OR s."sales_person_id" IS DISTINCT FROM b."sales_person_id" OR s."territory_id" IS DISTINCT FROM b."territory_id" OR s."bill_to_address_id" IS DISTINCT FROM b."bill_to_address_id" OR s."ship_to_address_id" IS DISTINCT FROM b."ship_to_address_id" OR s."ship_method_id" IS DISTINCT FROM b."ship_method_id" OR s."credit_card_id" IS DISTINCT FROM b."credit_card_id" OR s."credit_card_approval_code" IS DISTINCT FROM b."credit_card_approval_code" OR s."sub_total" IS DISTINCT FROM b."sub_total" OR s."tax_amt" IS DISTINCT FROM b."tax_amt" OR s."freight" IS DISTINCT FROM b."freight" OR s."total_due" IS DISTINCT FROM b."total_due" OR s."modified_date" IS DISTINCT FROM b."modified_date" THEN 'update' ELSE 'unchanged' END AS action,
  s.modified_date AS previous_modified_date, b.modified_date AS modified_date
FROM batch b LEFT JOIN staged s ON s.sales_order_id = b.sales_order_id
