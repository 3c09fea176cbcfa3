-- Products holding at least 1.5% of the rows of order lines or cart items, with their share.
SELECT table_name, product_id, share FROM (
  SELECT 'sales_order_detail' AS table_name, "ProductID" AS product_id, count(*) / (SELECT count(*) FROM sales_order_detail) AS share
  FROM sales_order_detail GROUP BY 2
  UNION ALL
  SELECT 'shopping_cart_item', "ProductID", count(*) / (SELECT count(*) FROM shopping_cart_item)
  FROM shopping_cart_item GROUP BY 2)
WHERE share >= 0.015
