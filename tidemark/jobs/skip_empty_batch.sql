-- sales_order_header_stg after a first load of every row before 2024-10-01 and an empty second batch.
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
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00')
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament FROM run1
