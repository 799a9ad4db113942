-- with: extract, wide
SELECT order_id, number_of_items FROM wide
