-- depends: dim_status fact_sales dim_time
SELECT 'dim_status' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_status
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'dim_customer', count(*) FROM customers
UNION ALL SELECT 'dim_department', count(*) FROM departments
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_category', count(*) FROM categories
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
