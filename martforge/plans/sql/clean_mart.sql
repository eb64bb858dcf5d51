WITH lines AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY order_item_order_id NULLS LAST, order_item_product_id NULLS LAST, order_item_quantity NULLS LAST, order_item_subtotal NULLS LAST, order_item_product_price NULLS LAST
  ) = 1
),
orders_once AS (
  SELECT * FROM retail_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date NULLS LAST, order_customer_id NULLS LAST, order_status NULLS LAST
  ) = 1
),
customers_once AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_fname NULLS LAST, customer_lname NULLS LAST, customer_street NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST, customer_zipcode NULLS LAST
  ) = 1
),
products_once AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_id NULLS LAST, product_name NULLS LAST, product_description NULLS LAST, product_price NULLS LAST, product_image NULLS LAST
  ) = 1
),
categories_once AS (
  SELECT * FROM categories
  QUALIFY row_number() OVER (
    PARTITION BY category_id
    ORDER BY category_department_id NULLS LAST, category_name NULLS LAST
  ) = 1
),
cities AS (
  SELECT city_name, city_state,
         CAST(row_number() OVER (ORDER BY city_name NULLS FIRST, city_state NULLS FIRST) AS BIGINT) AS city_id
  FROM (SELECT DISTINCT customer_city AS city_name, customer_state AS city_state FROM customers_once) pairs
)
SELECT l.order_item_order_id AS order_id, o.order_customer_id AS customer_id, ci.city_id,
       l.order_item_product_id AS product_id, p.product_category_id AS category_id,
       ca.category_department_id AS department_id, o.order_date,
       CAST(sum(l.order_item_subtotal) AS DECIMAL(28,2)) AS sales_amount,
       CAST(sum(l.order_item_quantity) AS BIGINT) AS units_sold,
       DATE '2025-01-01' AS load_date
FROM lines l
LEFT JOIN orders_once o ON o.order_id = l.order_item_order_id
LEFT JOIN customers_once c ON c.customer_id = o.order_customer_id
LEFT JOIN cities ci ON c.customer_id IS NOT NULL
  AND ci.city_name IS NOT DISTINCT FROM c.customer_city AND ci.city_state IS NOT DISTINCT FROM c.customer_state
LEFT JOIN products_once p ON p.product_id = l.order_item_product_id
LEFT JOIN categories_once ca ON ca.category_id = p.product_category_id
GROUP BY ALL
