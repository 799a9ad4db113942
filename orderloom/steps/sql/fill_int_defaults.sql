-- with: extract, wide
SELECT order_id, score, installments FROM wide
