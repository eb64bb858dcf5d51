-- depends: fact_sales
SELECT grouping(f.department_id) = 0 AS by_department, grouping(c.city_state) = 0 AS by_state,
       grouping(f.order_year) = 0 AS by_year, f.department_id, c.city_state, CAST(f.order_year AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customer_count
FROM (SELECT *, year(order_date) AS order_year FROM fact_sales) f
JOIN dim_city c ON c.city_id = f.city_id
GROUP BY CUBE (f.department_id, c.city_state, f.order_year)
