SELECT customer_id, customer_fname, customer_lname,
       customer_fname || '.' || customer_lname || '@shop.' || customer_city || 'com' AS customer_email,
       customer_street, customer_city, customer_state, customer_zipcode,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER)
           AS customer_password
FROM customers
