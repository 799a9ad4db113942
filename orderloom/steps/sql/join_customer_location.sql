-- with: extract, wide
SELECT order_id, customer_id, customer_city, customer_state FROM wide
