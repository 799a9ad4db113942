WITH columns AS (
    SELECT 'dim_order_status' AS table_name, row_number() OVER () AS ordinal, column_name, column_type,
           (SELECT count(*) FROM stored_dim_order_status) AS table_rows
    FROM (DESCRIBE stored_dim_order_status)
    UNION ALL
    SELECT 'dim_customer', row_number() OVER (), column_name, column_type, (SELECT count(*) FROM stored_dim_customer)
    FROM (DESCRIBE stored_dim_customer)
    UNION ALL
    SELECT 'dim_product', row_number() OVER (), column_name, column_type, (SELECT count(*) FROM stored_dim_product)
    FROM (DESCRIBE stored_dim_product)
    UNION ALL
    SELECT 'dim_time', row_number() OVER (), column_name, column_type, 0 FROM (DESCRIBE stored_dim_time)
    UNION ALL
    SELECT 'dim_payment_method', row_number() OVER (), column_name, column_type, 0
    FROM (DESCRIBE stored_dim_payment_method)
    UNION ALL
    SELECT 'fact_order', row_number() OVER (), column_name, column_type, 0 FROM (DESCRIBE stored_fact_order)
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       max_length, ordinal = 1 AS is_primary_key, table_rows
FROM columns
LEFT JOIN (VALUES ('order_status', 40), ('payment_method', 50), ('order_day', 20), ('order_month', 20),
                  ('customer_city', 80), ('customer_state', 2), ('product_category', 80)
          ) widths (column_name, max_length) USING (column_name)
