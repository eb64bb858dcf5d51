SELECT o.order_id, o.order_date, c.customer_id, c.customer_city, c.customer_state
FROM retail_orders o JOIN customers c ON c.customer_id = o.order_customer_id
