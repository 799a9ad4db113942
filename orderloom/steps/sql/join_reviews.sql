-- with: extract, wide
SELECT order_id, score FROM wide
