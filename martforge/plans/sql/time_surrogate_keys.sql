SELECT date, CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS BIGINT) AS time_id
FROM (SELECT DISTINCT order_date AS date FROM retail_orders) dates
