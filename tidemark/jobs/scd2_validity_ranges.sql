-- Header versions (one per order and change time) as validity ranges until the next version.
WITH v AS (
  SELECT * FROM sales_order_header WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID", "ModifiedDate" ORDER BY "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1)
SELECT "SalesOrderID" AS sales_order_id, "ModifiedDate" AS valid_from,
       lead("ModifiedDate") OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate") AS valid_to,
       "RevisionNumber" AS revision_number, "Status" AS status, "TotalDue" AS total_due,
       lead("ModifiedDate") OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate") IS NULL AS is_current
FROM v
