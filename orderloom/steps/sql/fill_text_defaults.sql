-- with: extract, wide
SELECT order_id, payment_method, customer_city, customer_state FROM wide
