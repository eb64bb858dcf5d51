-- depends: fact_sales dim_time
SELECT 'customer' AS link, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)) AS BIGINT) AS missing
FROM fact_sales f
UNION ALL
SELECT 'city', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = f.city_id))
FROM fact_sales f
UNION ALL
SELECT 'product', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id))
FROM fact_sales f
UNION ALL
SELECT 'category', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = f.category_id))
FROM fact_sales f
UNION ALL
SELECT 'department', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = f.department_id))
FROM fact_sales f
UNION ALL
SELECT 'time', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.date IS NOT DISTINCT FROM f.order_date))
FROM fact_sales f
