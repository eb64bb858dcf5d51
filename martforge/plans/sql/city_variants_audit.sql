SELECT upper(trim(customer_city)) AS normalized_city, customer_state AS city_state,
       customer_city AS city_name, CAST(count(*) AS BIGINT) AS customer_count
FROM customers c
WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM customers d
      WHERE d.customer_state = c.customer_state
        AND upper(trim(d.customer_city)) = upper(trim(c.customer_city))
        AND d.customer_city <> c.customer_city)
GROUP BY customer_city, customer_state
