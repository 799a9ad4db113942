-- with: extract, wide, snapshot, load
WITH sides AS (
    SELECT order_status, payment_method, customer_state, score, installments, number_of_items,
           floor(payment_value)::HUGEINT AS whole, false AS is_new
    FROM old_fact
    LEFT JOIN old_status ON status_id = order_status_id
    LEFT JOIN old_method ON payment_method_id = order_payment_method_id
    LEFT JOIN old_customer ON customer_id = order_customer_id
    UNION ALL
    SELECT order_status, payment_method, customer_state, score, installments, number_of_items,
           floor(payment_value)::HUGEINT, true
    FROM checked WHERE NOT is_stored
),
counts AS (
    SELECT attribute_name, attribute_value,
           count(*) FILTER (NOT is_new) AS stored_orders, count(*) FILTER (is_new) AS extract_orders
    FROM (SELECT is_new,
                 unnest(['order_status', 'payment_method', 'customer_state', 'score', 'installments',
                         'number_of_items', 'payment_value']) AS attribute_name,
                 unnest([order_status, payment_method, customer_state, score::VARCHAR, installments::VARCHAR,
                         number_of_items::VARCHAR, (whole - (whole % 50 + 50) % 50)::VARCHAR]) AS attribute_value
          FROM sides)
    GROUP BY ALL
),
shares AS (
    SELECT *, (stored_orders + 0.5) / sum(stored_orders + 0.5) OVER own AS p,
           (extract_orders + 0.5) / sum(extract_orders + 0.5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY attribute_name)
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY attribute_name) AS drift FROM shares
