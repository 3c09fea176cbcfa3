-- Order-to-reason links, one copy of each distinct whole row.
SELECT DISTINCT * FROM sales_order_header_sales_reason
