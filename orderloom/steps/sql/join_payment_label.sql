-- with: extract, wide
SELECT order_id, payment_method FROM wide
