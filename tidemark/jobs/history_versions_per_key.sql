-- Per cart item: distinct change times, first creation, last change and the quantity of the latest row.
SELECT "ShoppingCartItemID" AS shopping_cart_item_id, count(DISTINCT "ModifiedDate") AS versions,
       min("DateCreated") AS first_created, max("ModifiedDate") AS last_modified,
       arg_max("Quantity", ("ModifiedDate", "Quantity")) AS last_quantity
FROM shopping_cart_item GROUP BY 1
