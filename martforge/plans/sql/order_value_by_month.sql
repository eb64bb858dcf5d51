-- depends: fact_sales
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
