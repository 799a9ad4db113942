-- with: extract, wide, empty, load
SELECT 'dim_order_status' AS table_name, order_status AS member FROM dim_status
UNION ALL SELECT 'dim_time', order_datetime::VARCHAR FROM dim_time
UNION ALL SELECT 'dim_payment_method', payment_method FROM dim_method
