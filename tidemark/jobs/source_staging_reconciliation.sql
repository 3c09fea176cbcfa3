-- Orders where staging after a 7-day look-back run disagrees with the source's latest rows.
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
    "ModifiedDate" AS "modified_date"
  FROM sales_order_header WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1),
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
    "ModifiedDate" AS "modified_date"
  FROM sales_order_header WHERE "ModifiedDate" >= TIMESTAMP '2024-12-30 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1),
cur AS (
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
    "ModifiedDate" AS "modified_date"
  FROM sales_order_header WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1),
s AS (SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b.sales_order_id = r.sales_order_id)
      UNION ALL SELECT * FROM run2)
SELECT coalesce(s.sales_order_id, c.sales_order_id) AS sales_order_id,
       CASE WHEN s.sales_order_id IS NULL THEN 'missing_in_staging'
            WHEN c.sales_order_id IS NULL THEN 'only_in_staging' ELSE 'stale' END AS status,
       s.modified_date AS staged_modified_date, c.modified_date AS source_modified_date
FROM s FULL OUTER JOIN cur c ON s.sales_order_id = c.sales_order_id
WHERE s.sales_order_id IS NULL OR c.sales_order_id IS NULL OR s."sales_order_id" IS DISTINCT FROM c."sales_order_id" OR s."revision_number" IS DISTINCT FROM c."revision_number" OR s."order_date" IS DISTINCT FROM c."order_date" OR s."due_date" IS DISTINCT FROM c."due_date" OR s."ship_date" IS DISTINCT FROM c."ship_date" OR s."status" IS DISTINCT FROM c."status" OR s."online_order_flag" IS DISTINCT FROM c."online_order_flag" OR s."sales_order_number" IS DISTINCT FROM c."sales_order_number" OR s."purchase_order_number" IS DISTINCT FROM c."purchase_order_number" OR s."account_number" IS DISTINCT FROM c."account_number" OR s."customer_id" IS DISTINCT FROM c."customer_id" OR s."sales_person_id" IS DISTINCT FROM c."sales_person_id" OR s."territory_id" IS DISTINCT FROM c."territory_id" OR s."bill_to_address_id" IS DISTINCT FROM c."bill_to_address_id" OR s."ship_to_address_id" IS DISTINCT FROM c."ship_to_address_id" OR s."ship_method_id" IS DISTINCT FROM c."ship_method_id" OR s."credit_card_id" IS DISTINCT FROM c."credit_card_id" OR s."credit_card_approval_code" IS DISTINCT FROM c."credit_card_approval_code" OR s."sub_total" IS DISTINCT FROM c."sub_total" OR s."tax_amt" IS DISTINCT FROM c."tax_amt" OR s."freight" IS DISTINCT FROM c."freight" OR s."total_due" IS DISTINCT FROM c."total_due" OR s."modified_date" IS DISTINCT FROM c."modified_date"
