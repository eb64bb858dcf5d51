SELECT city_name, city_state,
       CAST(row_number() OVER (ORDER BY city_name NULLS FIRST, city_state NULLS FIRST) AS BIGINT) AS city_id
FROM (SELECT DISTINCT customer_city AS city_name, customer_state AS city_state FROM customers) pairs
