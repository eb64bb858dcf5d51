SELECT o.order_status,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS subtotal_sum
FROM order_items i JOIN retail_orders o ON o.order_id = i.order_item_order_id
GROUP BY o.order_status
