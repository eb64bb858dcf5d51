SELECT DISTINCT product_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_product_id = p.product_id)
