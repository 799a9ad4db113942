SELECT 'dim_order_status' AS table_name, order_status AS member, status_id AS member_id FROM stored_dim_order_status
UNION ALL SELECT 'dim_time', order_datetime::VARCHAR, order_time_id FROM stored_dim_time
UNION ALL SELECT 'dim_payment_method', payment_method, payment_method_id FROM stored_dim_payment_method
