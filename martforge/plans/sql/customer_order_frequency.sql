-- depends: fact_sales
SELECT CAST(n AS BIGINT) AS orders_per_customer, CAST(count(*) AS BIGINT) AS customer_count
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY customer_id) per_customer
GROUP BY n
