SELECT upper(trim(order_status)) AS normalized_status, order_status AS status_name,
       CAST(count(*) AS BIGINT) AS order_count
FROM retail_orders
WHERE order_status IS NOT NULL
  AND upper(trim(order_status)) IN (
      SELECT upper(trim(order_status)) FROM retail_orders WHERE order_status IS NOT NULL
      GROUP BY 1 HAVING count(DISTINCT order_status) > 1)
GROUP BY order_status
