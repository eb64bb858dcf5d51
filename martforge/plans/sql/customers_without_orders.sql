SELECT DISTINCT customer_id FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = c.customer_id)
