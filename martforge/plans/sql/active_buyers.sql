-- depends: dim_city fact_sales
WITH bought AS (
  SELECT DISTINCT department_id, customer_id, CAST(order_date AS DATE) AS day FROM fact_sales WHERE order_date IS NOT NULL
  UNION
  SELECT DISTINCT NULL, customer_id, CAST(order_date AS DATE) FROM fact_sales WHERE order_date IS NOT NULL
),
active AS (
  SELECT department_id, customer_id, day, unnest(generate_series(0, 364)) AS later FROM bought
)
SELECT department_id, CAST(day + CAST(later AS INTEGER) AS DATE) AS day,
       CAST(count(DISTINCT customer_id) FILTER (later < 7) AS BIGINT) AS buyers_7,
       CAST(count(DISTINCT customer_id) FILTER (later < 28) AS BIGINT) AS buyers_28,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers_365
FROM active
WHERE CAST(day + CAST(later AS INTEGER) AS DATE) <= (SELECT max(day) FROM bought)
GROUP BY ALL
