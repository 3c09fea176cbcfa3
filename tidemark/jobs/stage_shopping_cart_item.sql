-- shopping_cart_item_stg after a first load of rows changed before 2024-10-01 and an
-- upsert of the latest row per key among rows changed since 2024-09-01.
WITH run1 AS (
  SELECT
    "ShoppingCartItemID" AS "shopping_cart_item_id",
    "ShoppingCartID" AS "shopping_cart_id",
    "Quantity" AS "quantity",
    "ProductID" AS "product_id",
    "DateCreated" AS "date_created",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2024-10-01 00:00:00' AS extract_date
  FROM shopping_cart_item
  WHERE "ModifiedDate" < TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "ShoppingCartItemID" DESC NULLS LAST, "ShoppingCartID" DESC NULLS LAST, "Quantity" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "DateCreated" DESC NULLS LAST) = 1),
run2 AS (
  SELECT
    "ShoppingCartItemID" AS "shopping_cart_item_id",
    "ShoppingCartID" AS "shopping_cart_id",
    "Quantity" AS "quantity",
    "ProductID" AS "product_id",
    "DateCreated" AS "date_created",
    "ModifiedDate" AS "modified_date",
    TIMESTAMP '2025-01-06 13:45:00' AS extract_date
  FROM shopping_cart_item
  WHERE "ModifiedDate" >= TIMESTAMP '2024-09-01 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY "ShoppingCartItemID", "ShoppingCartID", "DateCreated", "ModifiedDate"
    ORDER BY "ModifiedDate" DESC NULLS LAST, "ShoppingCartItemID" DESC NULLS LAST, "ShoppingCartID" DESC NULLS LAST, "Quantity" DESC NULLS LAST, "ProductID" DESC NULLS LAST, "DateCreated" DESC NULLS LAST) = 1)
SELECT *, 'adventure_works' AS source_name, 'sales' AS source_departament
FROM (
  SELECT * FROM run1 r WHERE NOT EXISTS (SELECT 1 FROM run2 b WHERE b."shopping_cart_item_id" = r."shopping_cart_item_id" AND b."shopping_cart_id" = r."shopping_cart_id" AND b."date_created" = r."date_created" AND b."modified_date" = r."modified_date")
  UNION ALL
  SELECT * FROM run2)
