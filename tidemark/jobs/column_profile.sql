-- Per table and column: rows, NULLs and distinct non-NULL values.
SELECT 'sales_order_header' AS table_name, 'SalesOrderID' AS column_name, count(*) AS rows, count(*) - count("SalesOrderID") AS nulls, count(DISTINCT "SalesOrderID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'RevisionNumber' AS column_name, count(*) AS rows, count(*) - count("RevisionNumber") AS nulls, count(DISTINCT "RevisionNumber") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'OrderDate' AS column_name, count(*) AS rows, count(*) - count("OrderDate") AS nulls, count(DISTINCT "OrderDate") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'DueDate' AS column_name, count(*) AS rows, count(*) - count("DueDate") AS nulls, count(DISTINCT "DueDate") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'ShipDate' AS column_name, count(*) AS rows, count(*) - count("ShipDate") AS nulls, count(DISTINCT "ShipDate") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'Status' AS column_name, count(*) AS rows, count(*) - count("Status") AS nulls, count(DISTINCT "Status") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'OnlineOrderFlag' AS column_name, count(*) AS rows, count(*) - count("OnlineOrderFlag") AS nulls, count(DISTINCT "OnlineOrderFlag") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'SalesOrderNumber' AS column_name, count(*) AS rows, count(*) - count("SalesOrderNumber") AS nulls, count(DISTINCT "SalesOrderNumber") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'PurchaseOrderNumber' AS column_name, count(*) AS rows, count(*) - count("PurchaseOrderNumber") AS nulls, count(DISTINCT "PurchaseOrderNumber") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'AccountNumber' AS column_name, count(*) AS rows, count(*) - count("AccountNumber") AS nulls, count(DISTINCT "AccountNumber") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'CustomerID' AS column_name, count(*) AS rows, count(*) - count("CustomerID") AS nulls, count(DISTINCT "CustomerID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'SalesPersonID' AS column_name, count(*) AS rows, count(*) - count("SalesPersonID") AS nulls, count(DISTINCT "SalesPersonID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'TerritoryID' AS column_name, count(*) AS rows, count(*) - count("TerritoryID") AS nulls, count(DISTINCT "TerritoryID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'BillToAddressID' AS column_name, count(*) AS rows, count(*) - count("BillToAddressID") AS nulls, count(DISTINCT "BillToAddressID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'ShipToAddressID' AS column_name, count(*) AS rows, count(*) - count("ShipToAddressID") AS nulls, count(DISTINCT "ShipToAddressID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'ShipMethodID' AS column_name, count(*) AS rows, count(*) - count("ShipMethodID") AS nulls, count(DISTINCT "ShipMethodID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'CreditCardID' AS column_name, count(*) AS rows, count(*) - count("CreditCardID") AS nulls, count(DISTINCT "CreditCardID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'CreditCardApprovalCode' AS column_name, count(*) AS rows, count(*) - count("CreditCardApprovalCode") AS nulls, count(DISTINCT "CreditCardApprovalCode") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'CurrencyRateID' AS column_name, count(*) AS rows, count(*) - count("CurrencyRateID") AS nulls, count(DISTINCT "CurrencyRateID") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'SubTotal' AS column_name, count(*) AS rows, count(*) - count("SubTotal") AS nulls, count(DISTINCT "SubTotal") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'TaxAmt' AS column_name, count(*) AS rows, count(*) - count("TaxAmt") AS nulls, count(DISTINCT "TaxAmt") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'Freight' AS column_name, count(*) AS rows, count(*) - count("Freight") AS nulls, count(DISTINCT "Freight") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'TotalDue' AS column_name, count(*) AS rows, count(*) - count("TotalDue") AS nulls, count(DISTINCT "TotalDue") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'Comment' AS column_name, count(*) AS rows, count(*) - count("Comment") AS nulls, count(DISTINCT "Comment") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM sales_order_header
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'SalesOrderID' AS column_name, count(*) AS rows, count(*) - count("SalesOrderID") AS nulls, count(DISTINCT "SalesOrderID") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'SalesOrderDetailID' AS column_name, count(*) AS rows, count(*) - count("SalesOrderDetailID") AS nulls, count(DISTINCT "SalesOrderDetailID") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'CarrierTrackingNumber' AS column_name, count(*) AS rows, count(*) - count("CarrierTrackingNumber") AS nulls, count(DISTINCT "CarrierTrackingNumber") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'OrderQty' AS column_name, count(*) AS rows, count(*) - count("OrderQty") AS nulls, count(DISTINCT "OrderQty") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'ProductID' AS column_name, count(*) AS rows, count(*) - count("ProductID") AS nulls, count(DISTINCT "ProductID") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'SpecialOfferID' AS column_name, count(*) AS rows, count(*) - count("SpecialOfferID") AS nulls, count(DISTINCT "SpecialOfferID") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'UnitPrice' AS column_name, count(*) AS rows, count(*) - count("UnitPrice") AS nulls, count(DISTINCT "UnitPrice") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'UnitPriceDiscount' AS column_name, count(*) AS rows, count(*) - count("UnitPriceDiscount") AS nulls, count(DISTINCT "UnitPriceDiscount") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'LineTotal' AS column_name, count(*) AS rows, count(*) - count("LineTotal") AS nulls, count(DISTINCT "LineTotal") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM sales_order_detail
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, 'SalesOrderID' AS column_name, count(*) AS rows, count(*) - count("SalesOrderID") AS nulls, count(DISTINCT "SalesOrderID") AS distinct_values FROM sales_order_header_sales_reason
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, 'SalesReasonID' AS column_name, count(*) AS rows, count(*) - count("SalesReasonID") AS nulls, count(DISTINCT "SalesReasonID") AS distinct_values FROM sales_order_header_sales_reason
UNION ALL
SELECT 'sales_order_header_sales_reason' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM sales_order_header_sales_reason
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'ShoppingCartItemID' AS column_name, count(*) AS rows, count(*) - count("ShoppingCartItemID") AS nulls, count(DISTINCT "ShoppingCartItemID") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'ShoppingCartID' AS column_name, count(*) AS rows, count(*) - count("ShoppingCartID") AS nulls, count(DISTINCT "ShoppingCartID") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'Quantity' AS column_name, count(*) AS rows, count(*) - count("Quantity") AS nulls, count(DISTINCT "Quantity") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'ProductID' AS column_name, count(*) AS rows, count(*) - count("ProductID") AS nulls, count(DISTINCT "ProductID") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'DateCreated' AS column_name, count(*) AS rows, count(*) - count("DateCreated") AS nulls, count(DISTINCT "DateCreated") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'shopping_cart_item' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM shopping_cart_item
UNION ALL
SELECT 'sales_customer' AS table_name, 'CustomerID' AS column_name, count(*) AS rows, count(*) - count("CustomerID") AS nulls, count(DISTINCT "CustomerID") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'PersonID' AS column_name, count(*) AS rows, count(*) - count("PersonID") AS nulls, count(DISTINCT "PersonID") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'StoreID' AS column_name, count(*) AS rows, count(*) - count("StoreID") AS nulls, count(DISTINCT "StoreID") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'TerritoryID' AS column_name, count(*) AS rows, count(*) - count("TerritoryID") AS nulls, count(DISTINCT "TerritoryID") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'AccountNumber' AS column_name, count(*) AS rows, count(*) - count("AccountNumber") AS nulls, count(DISTINCT "AccountNumber") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'sales_customer' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM sales_customer
UNION ALL
SELECT 'credit_card' AS table_name, 'CreditCardID' AS column_name, count(*) AS rows, count(*) - count("CreditCardID") AS nulls, count(DISTINCT "CreditCardID") AS distinct_values FROM credit_card
UNION ALL
SELECT 'credit_card' AS table_name, 'CardType' AS column_name, count(*) AS rows, count(*) - count("CardType") AS nulls, count(DISTINCT "CardType") AS distinct_values FROM credit_card
UNION ALL
SELECT 'credit_card' AS table_name, 'CardNumber' AS column_name, count(*) AS rows, count(*) - count("CardNumber") AS nulls, count(DISTINCT "CardNumber") AS distinct_values FROM credit_card
UNION ALL
SELECT 'credit_card' AS table_name, 'ExpMonth' AS column_name, count(*) AS rows, count(*) - count("ExpMonth") AS nulls, count(DISTINCT "ExpMonth") AS distinct_values FROM credit_card
UNION ALL
SELECT 'credit_card' AS table_name, 'ExpYear' AS column_name, count(*) AS rows, count(*) - count("ExpYear") AS nulls, count(DISTINCT "ExpYear") AS distinct_values FROM credit_card
UNION ALL
SELECT 'credit_card' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM credit_card
UNION ALL
SELECT 'person_credit_card' AS table_name, 'BusinessEntityID' AS column_name, count(*) AS rows, count(*) - count("BusinessEntityID") AS nulls, count(DISTINCT "BusinessEntityID") AS distinct_values FROM person_credit_card
UNION ALL
SELECT 'person_credit_card' AS table_name, 'CreditCardID' AS column_name, count(*) AS rows, count(*) - count("CreditCardID") AS nulls, count(DISTINCT "CreditCardID") AS distinct_values FROM person_credit_card
UNION ALL
SELECT 'person_credit_card' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM person_credit_card
UNION ALL
SELECT 'store' AS table_name, 'BusinessEntityID' AS column_name, count(*) AS rows, count(*) - count("BusinessEntityID") AS nulls, count(DISTINCT "BusinessEntityID") AS distinct_values FROM store
UNION ALL
SELECT 'store' AS table_name, 'Name' AS column_name, count(*) AS rows, count(*) - count("Name") AS nulls, count(DISTINCT "Name") AS distinct_values FROM store
UNION ALL
SELECT 'store' AS table_name, 'SalesPersonID' AS column_name, count(*) AS rows, count(*) - count("SalesPersonID") AS nulls, count(DISTINCT "SalesPersonID") AS distinct_values FROM store
UNION ALL
SELECT 'store' AS table_name, 'Demographics' AS column_name, count(*) AS rows, count(*) - count("Demographics") AS nulls, count(DISTINCT "Demographics") AS distinct_values FROM store
UNION ALL
SELECT 'store' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM store
UNION ALL
SELECT 'store' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM store
UNION ALL
SELECT 'sales_territory' AS table_name, 'TerritoryID' AS column_name, count(*) AS rows, count(*) - count("TerritoryID") AS nulls, count(DISTINCT "TerritoryID") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'Name' AS column_name, count(*) AS rows, count(*) - count("Name") AS nulls, count(DISTINCT "Name") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'CountryRegionCode' AS column_name, count(*) AS rows, count(*) - count("CountryRegionCode") AS nulls, count(DISTINCT "CountryRegionCode") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'Group' AS column_name, count(*) AS rows, count(*) - count("Group") AS nulls, count(DISTINCT "Group") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'SalesYTD' AS column_name, count(*) AS rows, count(*) - count("SalesYTD") AS nulls, count(DISTINCT "SalesYTD") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'SalesLastYear' AS column_name, count(*) AS rows, count(*) - count("SalesLastYear") AS nulls, count(DISTINCT "SalesLastYear") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'CostYTD' AS column_name, count(*) AS rows, count(*) - count("CostYTD") AS nulls, count(DISTINCT "CostYTD") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'CostLastYear' AS column_name, count(*) AS rows, count(*) - count("CostLastYear") AS nulls, count(DISTINCT "CostLastYear") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM sales_territory
UNION ALL
SELECT 'special_offer' AS table_name, 'SpecialOfferID' AS column_name, count(*) AS rows, count(*) - count("SpecialOfferID") AS nulls, count(DISTINCT "SpecialOfferID") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'Description' AS column_name, count(*) AS rows, count(*) - count("Description") AS nulls, count(DISTINCT "Description") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'DiscountPct' AS column_name, count(*) AS rows, count(*) - count("DiscountPct") AS nulls, count(DISTINCT "DiscountPct") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'Type' AS column_name, count(*) AS rows, count(*) - count("Type") AS nulls, count(DISTINCT "Type") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'Category' AS column_name, count(*) AS rows, count(*) - count("Category") AS nulls, count(DISTINCT "Category") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'StartDate' AS column_name, count(*) AS rows, count(*) - count("StartDate") AS nulls, count(DISTINCT "StartDate") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'EndDate' AS column_name, count(*) AS rows, count(*) - count("EndDate") AS nulls, count(DISTINCT "EndDate") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'MinQty' AS column_name, count(*) AS rows, count(*) - count("MinQty") AS nulls, count(DISTINCT "MinQty") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'MaxQty' AS column_name, count(*) AS rows, count(*) - count("MaxQty") AS nulls, count(DISTINCT "MaxQty") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM special_offer
UNION ALL
SELECT 'special_offer_product' AS table_name, 'SpecialOfferID' AS column_name, count(*) AS rows, count(*) - count("SpecialOfferID") AS nulls, count(DISTINCT "SpecialOfferID") AS distinct_values FROM special_offer_product
UNION ALL
SELECT 'special_offer_product' AS table_name, 'ProductID' AS column_name, count(*) AS rows, count(*) - count("ProductID") AS nulls, count(DISTINCT "ProductID") AS distinct_values FROM special_offer_product
UNION ALL
SELECT 'special_offer_product' AS table_name, 'rowguid' AS column_name, count(*) AS rows, count(*) - count("rowguid") AS nulls, count(DISTINCT "rowguid") AS distinct_values FROM special_offer_product
UNION ALL
SELECT 'special_offer_product' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM special_offer_product
UNION ALL
SELECT 'currency_rate' AS table_name, 'CurrencyRateID' AS column_name, count(*) AS rows, count(*) - count("CurrencyRateID") AS nulls, count(DISTINCT "CurrencyRateID") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'CurrencyRateDate' AS column_name, count(*) AS rows, count(*) - count("CurrencyRateDate") AS nulls, count(DISTINCT "CurrencyRateDate") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'FromCurrencyCode' AS column_name, count(*) AS rows, count(*) - count("FromCurrencyCode") AS nulls, count(DISTINCT "FromCurrencyCode") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'ToCurrencyCode' AS column_name, count(*) AS rows, count(*) - count("ToCurrencyCode") AS nulls, count(DISTINCT "ToCurrencyCode") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'AverageRate' AS column_name, count(*) AS rows, count(*) - count("AverageRate") AS nulls, count(DISTINCT "AverageRate") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'EndOfDayRate' AS column_name, count(*) AS rows, count(*) - count("EndOfDayRate") AS nulls, count(DISTINCT "EndOfDayRate") AS distinct_values FROM currency_rate
UNION ALL
SELECT 'currency_rate' AS table_name, 'ModifiedDate' AS column_name, count(*) AS rows, count(*) - count("ModifiedDate") AS nulls, count(DISTINCT "ModifiedDate") AS distinct_values FROM currency_rate
