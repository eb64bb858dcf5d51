-- depends: fact_sales dropped_lines_audit
SELECT CAST(a.n AS BIGINT) AS total_lines,
       CAST(a.s AS DECIMAL(38,2)) AS total_subtotal,
       CAST(a.n - d.n AS BIGINT) AS kept_lines,
       CAST(a.s - d.s AS DECIMAL(38,2)) AS kept_subtotal,
       CAST(d.n AS BIGINT) AS dropped_lines,
       CAST(d.s AS DECIMAL(38,2)) AS dropped_subtotal,
       CAST(f.s AS DECIMAL(38,2)) AS fact_sales_amount
FROM (SELECT count(*) AS n, coalesce(sum(order_item_subtotal), 0) AS s FROM order_items) a,
     (SELECT count(*) AS n, coalesce(sum(order_item_subtotal), 0) AS s FROM dropped_lines_audit) d,
     (SELECT coalesce(sum(sales_amount), 0) AS s FROM fact_sales) f
