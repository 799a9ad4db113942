-- with: extract
SELECT order_id, year(order_datetime)::INTEGER AS order_year FROM first_orders
