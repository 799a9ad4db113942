-- One row per order, the long way: join everything, then keep the first combination.
wide AS (
    SELECT DISTINCT ON (o.order_id)
           o.*, n.number_of_items, i.product_id, i.price AS product_price, i.freight_value,
           n.number_of_items * (i.price::DECIMAL(38, 6) + i.freight_value) AS payment_value,
           coalesce(l.payment_method, 'Not defined') AS payment_method,
           coalesce(p.payment_installments, -1) AS installments,
           coalesce(c.customer_city, 'Not informed') AS customer_city,
           coalesce(c.customer_state, 'Not informed') AS customer_state,
           coalesce(r.score, -1) AS score
    FROM first_orders o
    LEFT JOIN (SELECT order_id, max(order_item_id) AS number_of_items FROM item_rows GROUP BY ALL) n USING (order_id)
    LEFT JOIN item_rows i USING (order_id)
    LEFT JOIN payment_labels l USING (order_id)
    LEFT JOIN payment_rows p USING (order_id)
    LEFT JOIN first_customers c USING (customer_id)
    LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM review_rows ORDER BY file_pos) r USING (order_id)
    ORDER BY i.file_pos, p.file_pos
),
keyed AS (
    SELECT wide.*, o.id AS order_key, c.id AS customer_key, p.id AS product_key,
           o.id IS NOT NULL AND file_pos > min(file_pos) OVER (PARTITION BY o.id) AS is_repeat,
           order_purchase_timestamp IS NOT NULL AND order_datetime IS NULL AS bad_timestamp
    FROM wide
    LEFT JOIN ids o ON o.spelled = order_id
    LEFT JOIN ids c ON c.spelled = customer_id
    LEFT JOIN ids p ON p.spelled = product_id
)
