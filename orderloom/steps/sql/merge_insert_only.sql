-- with: extract, wide, snapshot, load
SELECT product_id, product_category FROM dim_product WHERE is_new
