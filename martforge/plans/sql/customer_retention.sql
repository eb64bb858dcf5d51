-- depends: fact_sales
WITH bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_sales WHERE order_date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS first_month FROM bought GROUP BY customer_id
), sizes AS (
    SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month
)
SELECT f.first_month, CAST(date_diff('month', f.first_month, b.month) AS INTEGER) AS months_later,
       s.cohort_size, count(*) AS customers
FROM bought b JOIN firsts f USING (customer_id) JOIN sizes s USING (first_month)
GROUP BY ALL
