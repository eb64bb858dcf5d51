-- depends: dropped_lines_audit
SELECT reason,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS subtotal_sum
FROM dropped_lines_audit
GROUP BY reason
