-- depends: dim_city
SELECT * FROM dim_city
UNION ALL
SELECT city_name, city_state,
       (SELECT count(*) FROM dim_city) + row_number() OVER (ORDER BY city_name NULLS FIRST, city_state NULLS FIRST)
FROM (
    SELECT customer_city AS city_name, customer_state AS city_state FROM marketplace_customers
    EXCEPT SELECT city_name, city_state FROM dim_city
) pairs
