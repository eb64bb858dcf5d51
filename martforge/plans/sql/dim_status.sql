SELECT status_name,
       CAST(row_number() OVER (ORDER BY status_name NULLS FIRST) AS BIGINT) AS status_id
FROM (SELECT DISTINCT order_status AS status_name FROM retail_orders) statuses
