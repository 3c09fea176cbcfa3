-- Problems of the sales mapping: only source columns the mapping leaves out.
SELECT table_name, 'unmapped_column' AS problem, column_name
FROM information_schema.columns
WHERE table_name IN ('sales_order_header', 'sales_order_detail', 'sales_order_header_sales_reason',
                     'shopping_cart_item', 'sales_customer', 'credit_card', 'person_credit_card', 'store',
                     'sales_territory', 'special_offer', 'special_offer_product', 'currency_rate')
  AND (column_name = 'rowguid'
       OR (table_name = 'sales_order_header' AND column_name IN ('CurrencyRateID', 'Comment')))
