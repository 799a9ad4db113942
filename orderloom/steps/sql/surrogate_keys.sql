-- with: extract, wide, empty, load
SELECT 'dim_order_status' AS table_name, order_status AS member, status_id AS member_id FROM dim_status
UNION ALL SELECT 'dim_time', order_datetime::VARCHAR, order_time_id FROM dim_time
UNION ALL SELECT 'dim_payment_method', payment_method, payment_method_id FROM dim_method
