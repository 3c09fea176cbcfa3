-- One order line per (order, line): greatest change time, then greatest remaining columns in mapping order, NULL lowest.
SELECT "SalesOrderID" AS sales_order_id, "SalesOrderDetailID" AS sales_order_detail_id,
       "CarrierTrackingNumber" AS carrier_tracking_number, "OrderQty" AS order_qty, "ProductID" AS product_id,
       "SpecialOfferID" AS special_offer_id, "UnitPrice" AS unit_price, "UnitPriceDiscount" AS unit_price_discount,
       "LineTotal" AS line_total, "ModifiedDate" AS modified_date
FROM sales_order_detail
QUALIFY row_number() OVER (
  PARTITION BY "SalesOrderID", "SalesOrderDetailID"
  ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesOrderDetailID" DESC NULLS LAST,
           "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST,
           "SpecialOfferID" DESC NULLS LAST, "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST,
           "LineTotal" DESC NULLS LAST) = 1
