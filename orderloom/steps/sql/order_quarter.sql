-- with: extract
SELECT order_id, quarter(order_datetime)::INTEGER AS order_trimester FROM first_orders
