-- The sources with nulls for missing markers, the valid reviews, canonical ids and first rows.
markers AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
),
order_rows AS (
    SELECT file_pos,
           if(order_id IN missing, NULL, order_id) AS order_id,
           if(customer_id IN missing, NULL, customer_id) AS customer_id,
           if(order_status IN missing, NULL, order_status) AS order_status,
           if(order_purchase_timestamp IN missing, NULL, order_purchase_timestamp) AS order_purchase_timestamp
    FROM raw_orders, markers
),
item_rows AS (
    SELECT file_pos, if(order_id IN missing, NULL, order_id) AS order_id, order_item_id,
           if(product_id IN missing, NULL, product_id) AS product_id, price, freight_value
    FROM raw_order_items, markers
),
payment_rows AS (
    SELECT file_pos, if(order_id IN missing, NULL, order_id) AS order_id, payment_sequential,
           if(payment_type IN missing, NULL, payment_type) AS payment_type, payment_installments, paid_amount
    FROM raw_payments, markers
),
customer_rows AS (
    SELECT file_pos,
           if(customer_id IN missing, NULL, customer_id) AS customer_id,
           if(customer_unique_id IN missing, NULL, customer_unique_id) AS customer_unique_id,
           if(customer_city IN missing, NULL, customer_city) AS customer_city,
           if(customer_state IN missing, NULL, customer_state) AS customer_state
    FROM raw_customers, markers
),
product_rows AS (
    SELECT file_pos, if(product_id IN missing, NULL, product_id) AS product_id,
           if(product_category_name IN missing, NULL, product_category_name) AS product_category_name
    FROM raw_products, markers
),
review_objects AS (
    SELECT file_pos, body
    FROM (SELECT file_pos, CASE WHEN json_valid(doc) THEN doc END AS body FROM raw_reviews)
    WHERE json_type(body) = 'OBJECT'
),
timestamps AS (
    SELECT written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT order_purchase_timestamp AS written FROM order_rows
          UNION SELECT body ->> 'review_created_at' FROM review_objects)
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND written >= '0001'
),
review_rows AS (
    SELECT file_pos, body ->> '_id' AS review_id, body ->> 'order_id' AS order_id,
           CASE WHEN json_type(body, 'review_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(body ->> 'review_score', '-?\d+(\.\d+)?')
                THEN TRY_CAST(trunc(TRY_CAST(body ->> 'review_score' AS DOUBLE)) AS INTEGER) END AS score,
           moment AS created_at, body ->> 'review_comment' AS review_comment
    FROM review_objects LEFT JOIN timestamps ON written = (body ->> 'review_created_at')
),
ids AS (
    SELECT spelled, lower(concat_ws('-', digits[1:8], digits[9:12], digits[13:16], digits[17:20], digits[21:])) AS id
    FROM (SELECT spelled, replace(trim(replace(replace(spelled, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits
          FROM (SELECT order_id AS spelled FROM order_rows UNION SELECT customer_id FROM order_rows
                UNION SELECT order_id FROM item_rows
                UNION SELECT product_id FROM item_rows UNION SELECT product_id FROM product_rows
                UNION SELECT customer_id FROM customer_rows UNION SELECT order_id FROM review_rows))
    WHERE regexp_full_match(digits, '[0-9a-fA-F]{32}')
),
first_orders AS (
    SELECT DISTINCT ON (order_id) order_rows.*, moment AS order_datetime
    FROM order_rows LEFT JOIN timestamps ON written = order_purchase_timestamp
    WHERE order_id IS NOT NULL ORDER BY file_pos
),
first_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_rows WHERE customer_id IS NOT NULL ORDER BY file_pos
),
first_products AS (
    SELECT DISTINCT ON (product_id) * FROM product_rows WHERE product_id IS NOT NULL ORDER BY file_pos
),
distinct_items AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM item_rows ORDER BY file_pos),
distinct_payments AS (
    SELECT DISTINCT ON (order_id, payment_sequential, payment_type) * FROM payment_rows ORDER BY file_pos
),
payment_labels AS (
    SELECT order_id, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_method
    FROM payment_rows WHERE order_id IS NOT NULL GROUP BY order_id
)
