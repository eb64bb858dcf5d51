-- depends: dim_city
SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_subtotal, reason
FROM (
  SELECT i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_subtotal,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_item_order_id)
        THEN 'order_missing'
      WHEN NOT EXISTS (SELECT 1 FROM retail_orders o JOIN customers c ON c.customer_id = o.order_customer_id
                       WHERE o.order_id = i.order_item_order_id)
        THEN 'customer_missing'
      WHEN NOT EXISTS (SELECT 1 FROM retail_orders o JOIN customers c ON c.customer_id = o.order_customer_id
                       JOIN dim_city ci ON ci.city_name = c.customer_city AND ci.city_state = c.customer_state
                       WHERE o.order_id = i.order_item_order_id)
        THEN 'city_missing'
      WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
        THEN 'product_missing'
      WHEN NOT EXISTS (SELECT 1 FROM products p JOIN categories ca ON ca.category_id = p.product_category_id
                       WHERE p.product_id = i.order_item_product_id)
        THEN 'category_missing'
      WHEN NOT EXISTS (SELECT 1 FROM products p JOIN categories ca ON ca.category_id = p.product_category_id
                       JOIN departments d ON d.department_id = ca.category_department_id
                       WHERE p.product_id = i.order_item_product_id)
        THEN 'department_missing'
    END AS reason
  FROM order_items i
) lines
WHERE reason IS NOT NULL
