-- sales_order_detail_stg created from the whole raw batch since 2024-12-01, no deduplication.
WITH batch AS (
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
  WHERE "ModifiedDate" >= TIMESTAMP '2024-12-01 00:00:00')
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament FROM batch
