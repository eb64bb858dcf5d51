SELECT p.product_id, ca.category_id, ca.category_name, d.department_id, d.department_name
FROM products p
JOIN categories ca ON ca.category_id = p.product_category_id
JOIN departments d ON d.department_id = ca.category_department_id
