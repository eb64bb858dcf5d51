-- depends: dim_customer
SELECT customer_id,
       CASE WHEN customer_id % 100 <> 0 THEN customer_fname END AS customer_fname,
       CASE WHEN customer_id % 100 <> 0 THEN customer_lname END AS customer_lname,
       CASE WHEN customer_id % 100 <> 0 THEN customer_email END AS customer_email,
       CASE WHEN customer_id % 100 <> 0 THEN customer_street END AS customer_street,
       customer_city,
       customer_state,
       CASE WHEN customer_id % 100 <> 0 THEN customer_zipcode END AS customer_zipcode,
       CASE WHEN customer_id % 100 <> 0 THEN customer_password END AS customer_password
FROM dim_customer
