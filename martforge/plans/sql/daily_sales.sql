-- depends: fact_sales
SELECT CAST(order_date AS DATE) AS sales_day,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
