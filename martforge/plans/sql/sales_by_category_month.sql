-- depends: fact_sales
SELECT f.category_id, n.category_name, f.year, f.month, f.sales_amount, f.units_sold
FROM (SELECT category_id,
             CAST(year(order_date) AS INTEGER) AS year,
             CAST(month(order_date) AS INTEGER) AS month,
             CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
             CAST(sum(units_sold) AS BIGINT) AS units_sold
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3) f
LEFT JOIN (SELECT category_id, min(category_name) AS category_name FROM categories GROUP BY category_id) n
       ON n.category_id = f.category_id
