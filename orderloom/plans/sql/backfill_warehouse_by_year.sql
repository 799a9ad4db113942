-- with: extract, wide, empty, load
WITH batched AS (SELECT *, coalesce(year(order_datetime), 0)::INTEGER AS batch_year FROM checked),
customers AS (
    SELECT customer_key, min(batch_year) AS entered
    FROM (SELECT DISTINCT ON (batch_year, customer_key) * FROM batched ORDER BY file_pos)
    WHERE customer_key IS NOT NULL
      AND length(rtrim(customer_city, ' ')) <= 80 AND length(rtrim(customer_state, ' ')) <= 2
    GROUP BY customer_key
),
entries (table_name, entered) AS (
    SELECT 'dim_order_status', min(batch_year) FROM batched WHERE status_id IS NOT NULL GROUP BY status_id
    UNION ALL SELECT 'dim_payment_method', min(batch_year) FROM batched WHERE method_id IS NOT NULL GROUP BY method_id
    UNION ALL SELECT 'dim_time', min(batch_year) FROM batched WHERE NOT bad_timestamp GROUP BY time_id
    UNION ALL SELECT 'dim_customer', entered FROM customers
    UNION ALL SELECT 'dim_product', (SELECT min(batch_year) FROM batched) FROM dim_product
    UNION ALL
    SELECT 'fact_order', min(batch_year)
    FROM (SELECT DISTINCT ON (batch_year, order_key) * FROM batched ORDER BY file_pos)
    JOIN customers USING (customer_key)
    WHERE entered <= batch_year AND string_split(coalesce(reasons, ''), ',') <@ ['', 'repeated_order', 'no_customer']
    GROUP BY order_key
)
SELECT batch_year, table_name, count(*) FILTER (entered = batch_year) AS rows_inserted,
       count(*) FILTER (entered <= batch_year) AS rows_after
FROM (SELECT DISTINCT batch_year,
             unnest(['dim_order_status', 'dim_time', 'dim_customer', 'dim_product', 'dim_payment_method', 'fact_order'])
                 AS table_name
      FROM batched)
LEFT JOIN entries USING (table_name)
GROUP BY batch_year, table_name
