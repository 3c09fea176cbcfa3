-- Staged order-line keys (latest before 2024-10-01) that two or more raw rows since 2024-09-01 carry.
WITH staged AS (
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
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesOrderDetailID" DESC NULLS LAST, "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST, "LineTotal" DESC NULLS LAST) = 1)
SELECT "SalesOrderID" AS sales_order_id, "SalesOrderDetailID" AS sales_order_detail_id, count(*) AS batch_rows
FROM sales_order_detail b
WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  AND EXISTS (SELECT 1 FROM staged s WHERE s.sales_order_id = b."SalesOrderID" AND s.sales_order_detail_id = b."SalesOrderDetailID")
GROUP BY 1, 2 HAVING count(*) >= 2
