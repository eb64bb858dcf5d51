-- depends: fact_sales
SELECT c.city_state,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customer_count
FROM fact_sales f
JOIN dim_city c ON c.city_id = f.city_id
GROUP BY c.city_state
