-- with: extract, wide
SELECT 'dim_order_status' AS table_name, min(file_pos) AS file_pos, order_status AS source_key,
       'order_status_too_long' AS reasons
FROM wide WHERE length(rtrim(order_status, ' ')) > 40 GROUP BY order_status
UNION ALL
SELECT 'dim_payment_method', min(file_pos), payment_method, 'payment_method_too_long'
FROM wide WHERE length(rtrim(payment_method, ' ')) > 50 GROUP BY payment_method
UNION ALL
SELECT 'dim_time', min(file_pos), order_purchase_timestamp, 'bad_timestamp'
FROM keyed WHERE bad_timestamp GROUP BY order_purchase_timestamp
UNION ALL
SELECT table_name, file_pos, spelled,
       concat_ws(',', CASE WHEN spelled IS NULL THEN 'missing_id' WHEN id IS NULL THEN 'bad_id' END,
                 if(id IS NOT NULL AND length(rtrim(customer_city, ' ')) > 80, 'customer_city_too_long', NULL),
                 if(id IS NOT NULL AND length(rtrim(customer_state, ' ')) > 2, 'customer_state_too_long', NULL),
                 if(length(rtrim(product_category_name, ' ')) > 80, 'product_category_too_long', NULL)) AS reasons
FROM (SELECT 'dim_customer' AS table_name, file_pos, customer_id AS spelled, customer_key AS id, customer_city,
             customer_state
      FROM keyed
      WHERE NOT EXISTS (FROM stored_dim_customer d WHERE d.customer_id = customer_key)
      QUALIFY file_pos = min(file_pos) OVER (PARTITION BY coalesce(customer_key, customer_id))
      UNION ALL BY NAME
      SELECT 'dim_product' AS table_name, file_pos, product_id AS spelled, id, product_category_name
      FROM product_rows LEFT JOIN ids ON ids.spelled = product_id
      WHERE NOT EXISTS (FROM stored_dim_product d WHERE d.product_id = id)
      QUALIFY id IS NULL OR file_pos = min(file_pos) OVER (PARTITION BY id))
WHERE reasons != ''
