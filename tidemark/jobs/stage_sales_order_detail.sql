-- sales_order_detail_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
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
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."sales_order_id" = r."sales_order_id" AND b."sales_order_detail_id" = r."sales_order_detail_id")
  UNION ALL
  SELECT * FROM run2)
