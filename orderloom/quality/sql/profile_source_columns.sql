-- with: extract
WITH records AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS record FROM raw_orders t RIGHT JOIN markers ON true
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t RIGHT JOIN markers ON true
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t RIGHT JOIN markers ON true
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t RIGHT JOIN markers ON true
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t RIGHT JOIN markers ON true
),
cells AS (
    SELECT table_name, column_name, record ->> 'file_pos' AS file_pos, record ->> column_name AS cell,
           column_name NOT IN ('order_item_id', 'price', 'freight_value', 'payment_sequential',
                               'payment_installments', 'paid_amount') AS is_text
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
    WHERE column_name != 'file_pos'
)
SELECT table_name, column_name, count(file_pos) AS row_count, count(file_pos) - count(cell) AS null_count,
       count(*) FILTER (cell IN missing) AS marker_count,
       count(DISTINCT cell) FILTER (cell NOT IN missing) AS distinct_count,
       (max(length(cell)) FILTER (is_text AND cell NOT IN missing))::INTEGER AS max_length
FROM cells, markers
GROUP BY table_name, column_name
