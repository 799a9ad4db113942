-- with: extract, wide
SELECT order_id, product_id, product_price, freight_value FROM wide
