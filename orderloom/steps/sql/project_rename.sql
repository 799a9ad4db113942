-- with: extract
SELECT file_pos, p.product_id AS source_key, id AS product_id, product_category_name AS product_category
FROM product_rows p LEFT JOIN ids ON spelled = p.product_id
