-- Order-line changes per hour of change time: rows and distinct orders.
SELECT date_trunc('hour', "ModifiedDate") AS window_start, date_trunc('hour', "ModifiedDate") + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT "SalesOrderID") AS orders
FROM sales_order_detail WHERE "ModifiedDate" IS NOT NULL GROUP BY 1, 2
