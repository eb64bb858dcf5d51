SELECT date,
       CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS trimester,
       CAST(CASE WHEN month(date) <= 6 THEN 1 WHEN month(date) > 6 THEN 2 END AS INTEGER) AS semester
FROM (SELECT DISTINCT order_date AS date FROM retail_orders) dates
