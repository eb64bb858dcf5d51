-- depends: fact_sales
SELECT customer_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact_sales
GROUP BY customer_id
