-- customer_stg per environment: dev after both runs, prod after run 1 only.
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
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CustomerID" DESC NULLS LAST, "PersonID" DESC NULLS LAST, "StoreID" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "AccountNumber" DESC NULLS LAST) = 1),
dev AS (
  SELECT r.* FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."customer_id" = r."customer_id")
  UNION ALL
  SELECT b.* FROM run1 r JOIN run2 b ON b."customer_id" = r."customer_id"
  UNION ALL
  SELECT b.* FROM run2 b WHERE NOT EXISTS (SELECT 1 FROM run1 r WHERE r."customer_id" = b."customer_id"))
SELECT 'dev' AS environment, count(*) AS staged_rows, max(extract_date) AS latest_extract_date FROM dev
UNION ALL
SELECT 'prod', count(*), max(extract_date) FROM run1
