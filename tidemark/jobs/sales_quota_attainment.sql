-- Quotas and the orders placed from each quota's date until the same person's next one.
WITH quota AS (
  SELECT DISTINCT "BusinessEntityID" AS p, "QuotaDate" AS d, "SalesQuota" AS q FROM sales_person_quota_history
  WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "BusinessEntityID", "QuotaDate" ORDER BY "ModifiedDate" DESC, "SalesQuota" DESC) = 1
), period AS (
  SELECT *, lead(d) OVER (PARTITION BY p ORDER BY d) AS until FROM quota
), placed AS (
  SELECT "SalesPersonID" AS p, "OrderDate" AS t, "SubTotal" AS s FROM sales_order_header
  WHERE "ModifiedDate" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "SalesOrderID" ORDER BY "ModifiedDate" DESC, "RevisionNumber" DESC) = 1
)
SELECT period.p AS business_entity_id, d AS quota_date, q AS sales_quota, count(s) AS orders, coalesce(sum(s), 0) AS sales,
       CASE WHEN q <> 0 THEN coalesce(sum(s), 0)::DOUBLE / q::DOUBLE END AS attainment
FROM period LEFT JOIN placed ON placed.p = period.p AND t >= d AND (until IS NULL OR t < until)
GROUP BY period.p, d, q
