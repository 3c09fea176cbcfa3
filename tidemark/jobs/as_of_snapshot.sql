-- Order headers as they stood at 2024-06-30 23:59:59: each order's latest row changed by then.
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
FROM sales_order_header
WHERE "ModifiedDate" <= TIMESTAMP '2024-06-30 23:59:59'
QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "RevisionNumber" DESC NULLS LAST, "OrderDate" DESC NULLS LAST, "DueDate" DESC NULLS LAST, "ShipDate" DESC NULLS LAST, "Status" DESC NULLS LAST, "OnlineOrderFlag" DESC NULLS LAST, "SalesOrderNumber" DESC NULLS LAST, "PurchaseOrderNumber" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "SalesPersonID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "BillToAddressID" DESC NULLS LAST, "ShipToAddressID" DESC NULLS LAST, "ShipMethodID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CreditCardApprovalCode" DESC NULLS LAST, "SubTotal" DESC NULLS LAST, "TaxAmt" DESC NULLS LAST, "Freight" DESC NULLS LAST, "TotalDue" DESC NULLS LAST) = 1
