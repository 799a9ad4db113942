-- with: extract, wide
SELECT order_id, payment_value FROM wide
