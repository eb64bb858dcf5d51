SELECT order_item_order_id AS order_id, order_item_product_id AS product_id,
       CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS sales_amount,
       CAST(sum(order_item_quantity) AS BIGINT) AS units_sold
FROM order_items
GROUP BY 1, 2
