-- depends: fact_sales
SELECT f.department_id, d.department_name, f.category_id, c.category_name, f.sales_amount, f.units_sold
FROM (SELECT department_id, category_id,
             CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
             CAST(sum(units_sold) AS BIGINT) AS units_sold
      FROM fact_sales GROUP BY 1, 2) f
LEFT JOIN (SELECT department_id, min(department_name) AS department_name FROM departments GROUP BY 1) d
       ON d.department_id = f.department_id
LEFT JOIN (SELECT category_id, min(category_name) AS category_name FROM categories GROUP BY 1) c
       ON c.category_id = f.category_id
