-- depends: dim_city
SELECT o.order_id, c.customer_id, ci.city_id, p.product_id, ca.category_id, d.department_id, o.order_date,
       CAST(sum(oi.order_item_subtotal) AS DECIMAL(28,2)) AS sales_amount,
       CAST(sum(oi.order_item_quantity) AS BIGINT) AS units_sold,
       DATE '2025-01-01' AS load_date
FROM order_items oi
JOIN retail_orders o ON o.order_id = oi.order_item_order_id
JOIN customers c ON c.customer_id = o.order_customer_id
JOIN dim_city ci ON ci.city_name = c.customer_city AND ci.city_state = c.customer_state
JOIN products p ON p.product_id = oi.order_item_product_id
JOIN categories ca ON ca.category_id = p.product_category_id
JOIN departments d ON d.department_id = ca.category_department_id
GROUP BY o.order_id, c.customer_id, ci.city_id, p.product_id, ca.category_id, d.department_id, o.order_date
