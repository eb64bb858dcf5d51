SELECT r.table_name, r.column_name,
       c.column_name IS NOT NULL AS present,
       coalesce(CASE r.kind
         WHEN 'id' THEN c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') OR c.data_type LIKE 'DECIMAL(%,0)'
         WHEN 'text' THEN c.data_type = 'VARCHAR'
         WHEN 'number' THEN c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                            OR c.data_type LIKE 'DECIMAL%'
         WHEN 'when' THEN c.data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
       END, false) AS type_ok
FROM (VALUES
  ('departments', 'department_id', 'id'), ('departments', 'department_name', 'text'),
  ('categories', 'category_id', 'id'), ('categories', 'category_department_id', 'id'),
  ('categories', 'category_name', 'text'),
  ('products', 'product_id', 'id'), ('products', 'product_category_id', 'id'),
  ('products', 'product_name', 'text'), ('products', 'product_description', 'text'),
  ('products', 'product_price', 'number'), ('products', 'product_image', 'text'),
  ('customers', 'customer_id', 'id'), ('customers', 'customer_fname', 'text'),
  ('customers', 'customer_lname', 'text'), ('customers', 'customer_street', 'text'),
  ('customers', 'customer_city', 'text'), ('customers', 'customer_state', 'text'),
  ('customers', 'customer_zipcode', 'text'),
  ('retail_orders', 'order_id', 'id'), ('retail_orders', 'order_date', 'when'),
  ('retail_orders', 'order_customer_id', 'id'), ('retail_orders', 'order_status', 'text'),
  ('order_items', 'order_item_order_id', 'id'), ('order_items', 'order_item_product_id', 'id'),
  ('order_items', 'order_item_quantity', 'number'), ('order_items', 'order_item_subtotal', 'number')
) r(table_name, column_name, kind)
LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
