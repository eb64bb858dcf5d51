SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'departments') AS INTEGER) AS column_count
FROM departments
UNION ALL
SELECT 'categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'categories') AS INTEGER) AS column_count
FROM categories
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'customers') AS INTEGER) AS column_count
FROM customers
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_items') AS INTEGER) AS column_count
FROM order_items
UNION ALL
SELECT 'retail_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'retail_orders') AS INTEGER) AS column_count
FROM retail_orders
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'products') AS INTEGER) AS column_count
FROM products
