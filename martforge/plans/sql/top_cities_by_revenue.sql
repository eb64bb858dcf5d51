-- depends: fact_sales
SELECT CAST(row_number() OVER (ORDER BY t.sales_amount DESC, t.city_id) AS INTEGER) AS sales_rank,
       t.city_id, c.city_name, c.city_state, t.sales_amount
FROM (SELECT city_id, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount
      FROM fact_sales GROUP BY city_id HAVING sum(sales_amount) IS NOT NULL) t
JOIN dim_city c ON c.city_id = t.city_id
ORDER BY t.sales_amount DESC, t.city_id
LIMIT 10
