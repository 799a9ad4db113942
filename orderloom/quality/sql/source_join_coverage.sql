-- with: extract
WITH lefts AS (
    SELECT unnest(['orders_items', 'orders_payments', 'orders_reviews']) AS link_name, order_id AS id FROM order_rows
    UNION ALL SELECT 'orders_customers', customer_id FROM order_rows
    UNION ALL SELECT 'items_products', product_id FROM item_rows
),
rights AS (
    SELECT 'orders_items' AS link_name, order_id AS id FROM item_rows
    UNION ALL SELECT 'orders_payments', order_id FROM payment_rows
    UNION ALL SELECT 'orders_reviews', order_id FROM review_rows
    UNION ALL SELECT 'orders_customers', customer_id FROM customer_rows
    UNION ALL SELECT 'items_products', product_id FROM product_rows
),
sides AS (
    FROM (SELECT link_name, id, count(*) AS l FROM lefts GROUP BY ALL)
    FULL JOIN (SELECT link_name, id, count(*) AS r FROM rights GROUP BY ALL) USING (link_name, id)
)
SELECT link_name, count(l * r) AS matched_keys, count(id) FILTER (r IS NULL) AS left_only_keys,
       count(id) FILTER (l IS NULL) AS right_only_keys, coalesce(max(r) FILTER (l > 0), 0) AS max_right_rows,
       coalesce(sum(l * coalesce(r, 1)), 0)::BIGINT AS joined_rows
FROM unnest(['orders_items', 'orders_payments', 'orders_reviews', 'orders_customers', 'items_products']) v (link_name)
LEFT JOIN sides USING (link_name)
GROUP BY link_name
