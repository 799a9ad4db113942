-- with: extract
SELECT file_pos, p.product_id AS source_key, id AS product_id,
       coalesce(product_category_name, 'Not informed') AS product_category,
       nullif(concat_ws(',', CASE WHEN p.product_id IS NULL THEN 'missing_id' WHEN id IS NULL THEN 'bad_id' END,
                        if(length(rtrim(product_category_name, ' ')) > 80, 'product_category_too_long', NULL)), '')
           AS reasons
FROM product_rows p LEFT JOIN ids ON spelled = p.product_id
WHERE NOT EXISTS (FROM stored_dim_product d WHERE d.product_id = id)
QUALIFY id IS NULL OR file_pos = min(file_pos) OVER (PARTITION BY id)
