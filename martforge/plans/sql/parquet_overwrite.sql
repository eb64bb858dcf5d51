SELECT * FROM order_items WHERE order_item_product_id = 7
