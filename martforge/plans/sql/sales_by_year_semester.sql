-- depends: fact_sales
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(CASE WHEN month(order_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semester,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
