-- Each table's rows before and after a load.
sizes AS (
    SELECT 'dim_order_status' AS table_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) AS all_rows
    FROM dim_status
    UNION ALL SELECT 'dim_time', count(*) FILTER (NOT is_new), count(*) FROM dim_time
    UNION ALL SELECT 'dim_customer', count(*) FILTER (NOT is_new), count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FILTER (NOT is_new), count(*) FROM dim_product
    UNION ALL SELECT 'dim_payment_method', count(*) FILTER (NOT is_new), count(*) FROM dim_method
    UNION ALL SELECT 'fact_order', count(*) FILTER (NOT is_new), count(*) FROM fact
)
