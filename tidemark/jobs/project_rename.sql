-- Sales territories under their staging names.
SELECT "TerritoryID" AS territory_id, "Name" AS name, "CountryRegionCode" AS country_region_code,
       "Group" AS "group", "SalesYTD" AS sales_ytd, "SalesLastYear" AS sales_last_year,
       "CostYTD" AS cost_ytd, "CostLastYear" AS cost_last_year, "ModifiedDate" AS modified_date
FROM sales_territory
