-- with: extract
SELECT * FROM product_rows
