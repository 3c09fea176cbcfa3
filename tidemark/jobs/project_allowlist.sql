-- Order lines with only the mapped columns, in mapping order.
SELECT "SalesOrderID", "SalesOrderDetailID", "CarrierTrackingNumber", "OrderQty", "ProductID",
       "SpecialOfferID", "UnitPrice", "UnitPriceDiscount", "LineTotal", "ModifiedDate"
FROM sales_order_detail
