-- depends: fact_sales
WITH bought AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
orders AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS order_count
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, other_product_id) AS position FROM pairs
)
SELECT product_id, CAST(position AS INTEGER) AS position, other_product_id, order_count, order_count / n AS share
FROM ranked JOIN orders USING (product_id)
WHERE position <= 5
