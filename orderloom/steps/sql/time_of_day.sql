-- with: extract
SELECT order_id, strftime(order_datetime, '%H:%M:%S') AS order_hour FROM first_orders
