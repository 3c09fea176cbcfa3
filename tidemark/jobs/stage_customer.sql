-- customer_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "CustomerID" AS "customer_id",
    "PersonID" AS "person_id",
    "StoreID" AS "store_id",
    "TerritoryID" AS "territory_id",
    "AccountNumber" AS "account_number",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_customer
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CustomerID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CustomerID" AS "customer_id",
    "PersonID" AS "person_id",
    "StoreID" AS "store_id",
    "TerritoryID" AS "territory_id",
    "AccountNumber" AS "account_number",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_customer
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CustomerID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."customer_id" = r."customer_id")
  UNION ALL
  SELECT * FROM run2)
