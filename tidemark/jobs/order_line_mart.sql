-- Latest order lines with the latest rows of what they refer to.
WITH line AS (
  SELECT * FROM sales_order_detail WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID", "SalesOrderDetailID" ORDER BY "ModifiedDate" DESC,
    "CarrierTrackingNumber" DESC NULLS LAST, "OrderQty" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST,
    "UnitPrice" DESC NULLS LAST, "UnitPriceDiscount" DESC NULLS LAST, "LineTotal" DESC NULLS LAST) = 1
), placed AS (
  SELECT * FROM sales_order_header WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC, "RevisionNumber" DESC) = 1
), buyer AS (
  SELECT * FROM sales_customer WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "CustomerID" ORDER BY "ModifiedDate" DESC, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST) = 1
), shop AS (
  SELECT * FROM store WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "BusinessEntityID" ORDER BY "ModifiedDate" DESC, "Name" DESC NULLS LAST) = 1
)
SELECT line."SalesOrderID" AS sales_order_id, "SalesOrderDetailID" AS sales_order_detail_id, "OrderDate" AS order_date, "Status" AS status,
       placed."CustomerID" AS customer_id, shop."Name" AS store_name, placed."SalesPersonID" AS sales_person_id,
       sales_territory."Name" AS territory_name, "CountryRegionCode" AS country_region_code, "ProductID" AS product_id,
       special_offer."Category" AS offer_category, "OrderQty" AS order_qty, "LineTotal" AS line_total
FROM line LEFT JOIN placed ON placed."SalesOrderID" = line."SalesOrderID"
LEFT JOIN buyer ON buyer."CustomerID" = placed."CustomerID"
LEFT JOIN shop ON shop."BusinessEntityID" = buyer."StoreID"
LEFT JOIN sales_territory ON sales_territory."TerritoryID" = placed."TerritoryID" AND sales_territory."ModifiedDate" IS NOT NULL
LEFT JOIN special_offer ON special_offer."SpecialOfferID" = line."SpecialOfferID" AND special_offer."ModifiedDate" IS NOT NULL
