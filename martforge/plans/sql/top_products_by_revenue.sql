-- depends: fact_sales
SELECT CAST(row_number() OVER (ORDER BY sales_amount DESC, product_id) AS INTEGER) AS sales_rank,
       product_id, sales_amount, units_sold
FROM (SELECT product_id,
             CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
             CAST(sum(units_sold) AS BIGINT) AS units_sold
      FROM fact_sales GROUP BY product_id HAVING sum(sales_amount) IS NOT NULL) per_product
ORDER BY sales_amount DESC, product_id
LIMIT 10
