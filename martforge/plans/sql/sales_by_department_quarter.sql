-- depends: fact_sales dim_time
SELECT d.department_name, t.year, t.trimester,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold
FROM fact_sales f
JOIN departments d ON d.department_id = f.department_id
JOIN dim_time t ON t.date = f.order_date
GROUP BY 1, 2, 3
