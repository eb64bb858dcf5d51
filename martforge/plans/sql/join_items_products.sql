SELECT i.order_item_id, p.product_id, p.product_category_id, p.product_price,
       i.order_item_quantity, i.order_item_subtotal
FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
