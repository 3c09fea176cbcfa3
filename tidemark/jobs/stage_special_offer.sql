-- special_offer_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "Description" AS "description",
    "DiscountPct" AS "discount_pct",
    "Type" AS "type",
    "Category" AS "category",
    "StartDate" AS "start_date",
    "EndDate" AS "end_date",
    "MinQty" AS "min_qty",
    "MaxQty" AS "max_qty",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM special_offer
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "Description" DESC NULLS LAST, "DiscountPct" DESC NULLS LAST, "Type" DESC NULLS LAST, "Category" DESC NULLS LAST, "StartDate" DESC NULLS LAST, "EndDate" DESC NULLS LAST, "MinQty" DESC NULLS LAST, "MaxQty" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "Description" AS "description",
    "DiscountPct" AS "discount_pct",
    "Type" AS "type",
    "Category" AS "category",
    "StartDate" AS "start_date",
    "EndDate" AS "end_date",
    "MinQty" AS "min_qty",
    "MaxQty" AS "max_qty",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM special_offer
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "Description" DESC NULLS LAST, "DiscountPct" DESC NULLS LAST, "Type" DESC NULLS LAST, "Category" DESC NULLS LAST, "StartDate" DESC NULLS LAST, "EndDate" DESC NULLS LAST, "MinQty" DESC NULLS LAST, "MaxQty" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."special_offer_id" = r."special_offer_id")
  UNION ALL
  SELECT * FROM run2)
