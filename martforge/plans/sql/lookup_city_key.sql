-- depends: dim_city
SELECT c.customer_id, ci.city_id
FROM customers c JOIN dim_city ci ON ci.city_name = c.customer_city AND ci.city_state = c.customer_state
