-- with: extract, wide
SELECT order_id, installments FROM wide
