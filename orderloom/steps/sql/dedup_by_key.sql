-- with: extract
SELECT product_id, product_category_name FROM first_products
