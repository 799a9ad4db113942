WITH cells AS (
    SELECT 'dim_order_status' AS table_name, unnest(['status_id', 'order_status']) AS column_name,
           unnest([status_id, order_status]) AS cell
    FROM stored_dim_order_status
    UNION ALL
    SELECT 'dim_payment_method', unnest(['payment_method_id', 'payment_method']),
           unnest([payment_method_id, payment_method])
    FROM stored_dim_payment_method
    UNION ALL
    SELECT 'dim_time', unnest(['order_time_id', 'order_datetime']), unnest([order_time_id, order_datetime::VARCHAR])
    FROM stored_dim_time
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM stored_dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM stored_dim_product
    UNION ALL
    SELECT 'fact_order', column_name, cell
    FROM stored_fact_order UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_id$')))
),
links (dimension, id_column, fact_column) AS (
    VALUES ('dim_order_status', 'status_id', 'order_status_id'),
           ('dim_payment_method', 'payment_method_id', 'order_payment_method_id'),
           ('dim_time', 'order_time_id', 'order_time_id'),
           ('dim_customer', 'customer_id', 'order_customer_id'),
           ('dim_product', 'product_id', 'order_product_id')
),
rules (rule_name, table_name, column_name, other_table, other_column) AS (
    SELECT 'foreign_key', 'fact_order', fact_column, dimension, id_column FROM links
    UNION ALL SELECT 'unused', dimension, id_column, 'fact_order', fact_column FROM links
    UNION ALL SELECT 'primary_key', dimension, id_column, dimension, id_column FROM links
    UNION ALL
    SELECT r, t, c, t, c
    FROM (VALUES ('primary_key', 'fact_order', 'order_id'), ('unique', 'dim_order_status', 'order_status'),
                 ('unique', 'dim_payment_method', 'payment_method'), ('unique', 'dim_time', 'order_datetime')
         ) v (r, t, c)
),
counts AS (SELECT table_name AS other_table, column_name AS other_column, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT rule_name, table_name, column_name, count(is_row) AS rows_checked,
       count(is_row) FILTER (cell IS NULL) AS null_rows,
       count(is_row) FILTER (CASE rule_name WHEN 'primary_key' THEN cell IS NULL OR n > 1
                                            WHEN 'unique' THEN n > 1
                                            WHEN 'foreign_key' THEN cell IS NOT NULL AND n IS NULL
                                            ELSE n IS NULL END) AS findings
FROM rules
LEFT JOIN (SELECT *, true AS is_row FROM cells) USING (table_name, column_name)
LEFT JOIN counts USING (other_table, other_column, cell)
GROUP BY ALL
