-- Order lines after monthly windows 2022-12 .. 2025-01: each key's latest row, stamped with the end of its month.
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
    CAST(date_trunc('month', "ModifiedDate") + INTERVAL 1 MONTH AS TIMESTAMP) AS extract_date,
    'adventure_works' AS source_name, 'sales' AS source_departament
FROM sales_order_detail
WHERE "ModifiedDate" >= TIMESTAMP '2022-12-01 00:00:00' AND "ModifiedDate" < TIMESTAMP '2025-02-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY "SalesOrderID", "SalesOrderDetailID" ORDER BY "ModifiedDate" DESC NULLS LAST, "SalesOrderID" DESC NULLS LAST, "SalesOrderDetailID" DESC NULLS LAST, "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST, "LineTotal" DESC NULLS LAST) = 1
