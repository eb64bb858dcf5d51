-- depends: fact_sales
SELECT d.department_name, c.city_state,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
FROM fact_sales f
JOIN departments d ON d.department_id = f.department_id
JOIN dim_city c ON c.city_id = f.city_id
GROUP BY 1, 2
