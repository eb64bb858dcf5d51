-- depends: fact_sales_with_status
SELECT s.status_name,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
FROM fact_sales_with_status f
JOIN dim_status s ON s.status_id = f.status_id
GROUP BY s.status_id, s.status_name
