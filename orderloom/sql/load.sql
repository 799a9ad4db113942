-- The six tables after an insert-only load, and the orders that it checked.
dim_status AS (
    SELECT *, false AS is_new FROM old_status
    UNION ALL
    SELECT md5(concat_ws(':', 'dim_order_status', member))::UUID::VARCHAR, member, true
    FROM (SELECT order_status[1:40] AS member FROM wide WHERE coalesce(length(rtrim(order_status, ' ')), 0) <= 40
          EXCEPT SELECT order_status FROM old_status)
),
dim_method AS (
    SELECT *, false AS is_new FROM old_method
    UNION ALL
    SELECT md5(concat_ws(':', 'dim_payment_method', member))::UUID::VARCHAR, member, true
    FROM (SELECT payment_method[1:50] AS member FROM wide WHERE length(rtrim(payment_method, ' ')) <= 50
          EXCEPT SELECT payment_method FROM old_method)
),
dim_time AS (
    SELECT *, false AS is_new FROM old_time
    UNION ALL
    SELECT md5(concat_ws(':', 'dim_time', member::VARCHAR))::UUID::VARCHAR, member, dayname(member), monthname(member),
           quarter(member)::INTEGER, year(member)::INTEGER, member::DATE, strftime(member, '%H:%M:%S'), true
    FROM (SELECT order_datetime AS member FROM keyed WHERE NOT bad_timestamp EXCEPT SELECT order_datetime FROM old_time)
),
dim_customer AS (
    SELECT *, false AS is_new FROM old_customer
    UNION ALL
    SELECT customer_key, customer_city[1:80], customer_state[1:2], true
    FROM (SELECT DISTINCT ON (customer_key) * FROM keyed WHERE customer_key IS NOT NULL ORDER BY file_pos)
    WHERE customer_key NOT IN (SELECT customer_id FROM old_customer)
      AND length(rtrim(customer_city, ' ')) <= 80 AND length(rtrim(customer_state, ' ')) <= 2
),
dim_product AS (
    SELECT *, false AS is_new FROM old_product
    UNION ALL
    SELECT id, category[1:80], true
    FROM (SELECT DISTINCT ON (id) id, coalesce(product_category_name, 'Not informed') AS category
          FROM product_rows JOIN ids ON spelled = product_id ORDER BY file_pos)
    WHERE id NOT IN (SELECT product_id FROM old_product) AND length(rtrim(category, ' ')) <= 80
),
checked AS (
    SELECT *, nullif(concat_ws(',',
               if(order_key IS NULL, 'bad_order_id', NULL),
               if(is_repeat, 'repeated_order', NULL),
               if(bad_timestamp, 'bad_timestamp', NULL),
               if(has_customer, NULL, 'no_customer'),
               if(has_product OR product_id IS NULL, NULL, 'no_product'),
               if(status_id IS NULL, 'no_status', NULL),
               if(method_id IS NULL, 'no_payment_method', NULL),
               if(round(greatest(abs(payment_value), abs(product_price), abs(freight_value)), 2) >= 100000000
                  OR installments NOT BETWEEN -32768 AND 32767 OR number_of_items NOT BETWEEN -32768 AND 32767,
                  'out_of_range', NULL)), '') AS reasons
    FROM (SELECT k.*,
                 EXISTS (FROM old_fact d WHERE d.order_id = k.order_key) AS is_stored,
                 EXISTS (FROM dim_customer d WHERE d.customer_id = k.customer_key) AS has_customer,
                 EXISTS (FROM dim_product d WHERE d.product_id = k.product_key) AS has_product,
                 (SELECT min(status_id) FROM dim_status d
                  WHERE d.order_status IS NOT DISTINCT FROM k.order_status[1:40]
                    AND coalesce(length(rtrim(k.order_status, ' ')), 0) <= 40) AS status_id,
                 (SELECT min(payment_method_id) FROM dim_method d
                  WHERE d.payment_method = k.payment_method[1:50]
                    AND length(rtrim(k.payment_method, ' ')) <= 50) AS method_id,
                 (SELECT min(order_time_id) FROM dim_time d
                  WHERE d.order_datetime IS NOT DISTINCT FROM k.order_datetime) AS time_id
          FROM keyed k)
),
accepted AS (
    SELECT order_key AS order_id, score,
           round(payment_value, 2)::DECIMAL(10, 2) AS payment_value,
           round(product_price, 2)::DECIMAL(10, 2) AS product_price,
           round(freight_value, 2)::DECIMAL(10, 2) AS freight_value,
           installments::SMALLINT AS installments, number_of_items::SMALLINT AS number_of_items,
           time_id AS order_time_id, customer_key AS order_customer_id, product_key AS order_product_id,
           method_id AS order_payment_method_id, status_id AS order_status_id, NOT is_stored AS is_new
    FROM checked WHERE reasons IS NULL
),
fact AS (SELECT *, false AS is_new FROM old_fact UNION ALL FROM accepted WHERE is_new),
flat_versions AS (
    SELECT order_id, score, payment_value, product_price, freight_value, installments, number_of_items,
           order_datetime, order_customer_id AS customer_id, customer_city, customer_state,
           order_product_id AS product_id, product_category, payment_method, order_status, f.is_new, is_update
    FROM (SELECT *, false AS is_update FROM fact UNION ALL SELECT *, true FROM (FROM accepted EXCEPT FROM fact)) f
    LEFT JOIN dim_time USING (order_time_id)
    LEFT JOIN dim_customer c ON c.customer_id = order_customer_id
    LEFT JOIN dim_product p ON p.product_id = order_product_id
    LEFT JOIN dim_method ON payment_method_id = order_payment_method_id
    LEFT JOIN dim_status ON status_id = order_status_id
),
loaded AS (SELECT * EXCLUDE (is_update) FROM flat_versions WHERE NOT is_update)
