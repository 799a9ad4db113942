-- with: extract
SELECT order_id, order_datetime::DATE AS order_date FROM first_orders
