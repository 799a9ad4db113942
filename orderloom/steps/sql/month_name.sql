-- with: extract
SELECT order_id, monthname(order_datetime) AS order_month FROM first_orders
