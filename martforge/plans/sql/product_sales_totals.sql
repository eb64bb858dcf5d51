-- depends: fact_sales
SELECT product_id,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_sales
GROUP BY product_id
