-- depends: fact_sales
SELECT CAST(year(first_date) AS INTEGER) AS year,
       CAST(month(first_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS new_customers
FROM (SELECT customer_id, min(order_date) AS first_date
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_id) firsts
GROUP BY 1, 2
