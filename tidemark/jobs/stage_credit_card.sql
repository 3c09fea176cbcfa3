-- credit_card_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "CreditCardID" AS "credit_card_id",
    "CardType" AS "card_type",
    "CardNumber" AS "card_number",
    "ExpMonth" AS "exp_month",
    "ExpYear" AS "exp_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM credit_card
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CreditCardID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CardType" DESC NULLS LAST, "CardNumber" DESC NULLS LAST, "ExpMonth" DESC NULLS LAST, "ExpYear" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CreditCardID" AS "credit_card_id",
    "CardType" AS "card_type",
    "CardNumber" AS "card_number",
    "ExpMonth" AS "exp_month",
    "ExpYear" AS "exp_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM credit_card
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CreditCardID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CreditCardID" DESC NULLS LAST, "CardType" DESC NULLS LAST, "CardNumber" DESC NULLS LAST, "ExpMonth" DESC NULLS LAST, "ExpYear" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."credit_card_id" = r."credit_card_id")
  UNION ALL
  SELECT * FROM run2)
