SELECT i.order_item_id, o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_product_id, i.order_item_quantity, i.order_item_subtotal
FROM order_items i JOIN retail_orders o ON o.order_id = i.order_item_order_id
