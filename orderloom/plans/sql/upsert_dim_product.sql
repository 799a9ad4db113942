-- with: extract
WITH latest AS (
    SELECT id AS product_id, arg_max(product_category_name[1:80], file_pos) AS category
    FROM product_rows JOIN ids ON spelled = product_id
    WHERE coalesce(length(rtrim(product_category_name, ' ')), 0) <= 80
    GROUP BY id
)
SELECT product_id, coalesce(category, s.product_category) AS product_category, s.product_category AS previous_category,
       if(category IS NOT NULL AND category IS DISTINCT FROM s.product_category, 'updated', 'unchanged') AS outcome
FROM stored_dim_product s LEFT JOIN latest USING (product_id)
UNION ALL
SELECT product_id, coalesce(category, 'Not informed'), NULL, 'inserted'
FROM latest ANTI JOIN stored_dim_product USING (product_id)
