-- with: extract
SELECT order_id, dayname(order_datetime) AS order_day FROM first_orders
