-- special_offer_product_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "ProductID" AS "product_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM special_offer_product
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID", "ProductID", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "ProductID" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "SpecialOfferID" AS "special_offer_id",
    "ProductID" AS "product_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM special_offer_product
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "SpecialOfferID", "ProductID", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "SpecialOfferID" DESC NULLS LAST, "ProductID" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."special_offer_id" = r."special_offer_id" AND b."product_id" = r."product_id" AND b."modified_date" = r."modified_date")
  UNION ALL
  SELECT * FROM run2)
