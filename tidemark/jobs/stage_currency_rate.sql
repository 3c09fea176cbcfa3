-- currency_rate_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "CurrencyRateID" AS "currency_rate_id",
    "CurrencyRateDate" AS "currency_rate_date",
    "FromCurrencyCode" AS "from_currency_code",
    "ToCurrencyCode" AS "to_currency_code",
    "AverageRate" AS "average_rate",
    "EndOfDayRate" AS "end_of_day_rate",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM currency_rate
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CurrencyRateID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CurrencyRateID" DESC NULLS LAST, "CurrencyRateDate" DESC NULLS LAST, "FromCurrencyCode" DESC NULLS LAST, "ToCurrencyCode" DESC NULLS LAST, "AverageRate" DESC NULLS LAST, "EndOfDayRate" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "CurrencyRateID" AS "currency_rate_id",
    "CurrencyRateDate" AS "currency_rate_date",
    "FromCurrencyCode" AS "from_currency_code",
    "ToCurrencyCode" AS "to_currency_code",
    "AverageRate" AS "average_rate",
    "EndOfDayRate" AS "end_of_day_rate",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM currency_rate
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "CurrencyRateID"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "CurrencyRateID" DESC NULLS LAST, "CurrencyRateDate" DESC NULLS LAST, "FromCurrencyCode" DESC NULLS LAST, "ToCurrencyCode" DESC NULLS LAST, "AverageRate" DESC NULLS LAST, "EndOfDayRate" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."currency_rate_id" = r."currency_rate_id")
  UNION ALL
  SELECT * FROM run2)
