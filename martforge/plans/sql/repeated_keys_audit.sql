SELECT 'departments' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT department_id AS key_value, count(*) AS copies FROM departments GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT department_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM departments) u GROUP BY 1) d
  ON d.key_value = c.key_value
UNION ALL
SELECT 'categories' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT category_id AS key_value, count(*) AS copies FROM categories GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT category_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM categories) u GROUP BY 1) d
  ON d.key_value = c.key_value
UNION ALL
SELECT 'products' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT product_id AS key_value, count(*) AS copies FROM products GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT product_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM products) u GROUP BY 1) d
  ON d.key_value = c.key_value
UNION ALL
SELECT 'customers' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT customer_id AS key_value, count(*) AS copies FROM customers GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT customer_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customers) u GROUP BY 1) d
  ON d.key_value = c.key_value
UNION ALL
SELECT 'retail_orders' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT order_id AS key_value, count(*) AS copies FROM retail_orders GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT order_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM retail_orders) u GROUP BY 1) d
  ON d.key_value = c.key_value
UNION ALL
SELECT 'order_items' AS table_name, CAST(c.key_value AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT order_item_id AS key_value, count(*) AS copies FROM order_items GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT order_item_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_items) u GROUP BY 1) d
  ON d.key_value = c.key_value
