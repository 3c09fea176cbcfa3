-- sales_territory_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "TerritoryID" AS "territory_id",
    "Name" AS "name",
    "CountryRegionCode" AS "country_region_code",
    "Group" AS "group",
    "SalesYTD" AS "sales_ytd",
    "SalesLastYear" AS "sales_last_year",
    "CostYTD" AS "cost_ytd",
    "CostLastYear" AS "cost_last_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM sales_territory
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "TerritoryID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "Name" DESC NULLS LAST, "CountryRegionCode" DESC NULLS LAST, "Group" DESC NULLS LAST, "SalesYTD" DESC NULLS LAST, "SalesLastYear" DESC NULLS LAST, "CostYTD" DESC NULLS LAST, "CostLastYear" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "TerritoryID" AS "territory_id",
    "Name" AS "name",
    "CountryRegionCode" AS "country_region_code",
    "Group" AS "group",
    "SalesYTD" AS "sales_ytd",
    "SalesLastYear" AS "sales_last_year",
    "CostYTD" AS "cost_ytd",
    "CostLastYear" AS "cost_last_year",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM sales_territory
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "TerritoryID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "TerritoryID" DESC NULLS LAST, "Name" DESC NULLS LAST, "CountryRegionCode" DESC NULLS LAST, "Group" DESC NULLS LAST, "SalesYTD" DESC NULLS LAST, "SalesLastYear" DESC NULLS LAST, "CostYTD" DESC NULLS LAST, "CostLastYear" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."territory_id" = r."territory_id")
  UNION ALL
  SELECT * FROM run2)
