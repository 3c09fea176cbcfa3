-- Cart items whose merge key has a NULL part, with the NULL key columns listed in key order.
SELECT "ShoppingCartItemID" AS shopping_cart_item_id, "ShoppingCartID" AS shopping_cart_id, "Quantity" AS quantity,
       "ProductID" AS product_id, "DateCreated" AS date_created, "ModifiedDate" AS modified_date,
       concat_ws(',',
         CASE WHEN "ShoppingCartItemID" IS NULL THEN 'shopping_cart_item_id' END,
         CASE WHEN "ShoppingCartID" IS NULL THEN 'shopping_cart_id' END,
         CASE WHEN "DateCreated" IS NULL THEN 'date_created' END,
         CASE WHEN "ModifiedDate" IS NULL THEN 'modified_date' END) AS null_key_columns
FROM shopping_cart_item
WHERE "ShoppingCartItemID" IS NULL OR "ShoppingCartID" IS NULL OR "DateCreated" IS NULL OR "ModifiedDate" IS NULL
