-- depends: dim_status fact_sales dim_time
SELECT 'dim_status' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS DECIMAL(38,2)) AS total FROM dim_status
UNION ALL SELECT 'dim_city', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM dim_city
UNION ALL SELECT 'dim_customer', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM customers
UNION ALL SELECT 'dim_department', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM departments
UNION ALL SELECT 'dim_product', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM products
UNION ALL SELECT 'dim_category', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM categories
UNION ALL SELECT 'dim_time', count(*), CAST(NULL AS DECIMAL(38,2)) AS total FROM dim_time
UNION ALL SELECT 'fact_sales', count(*), CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total FROM fact_sales
