-- person_credit_card_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "CreditCardID" AS "credit_card_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM person_credit_card
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "BusinessEntityID" AS "business_entity_id",
    "CreditCardID" AS "credit_card_id",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM person_credit_card
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "BusinessEntityID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "BusinessEntityID" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."business_entity_id" = r."business_entity_id")
  UNION ALL
  SELECT * FROM run2)
