-- with: extract, wide
SELECT * EXCLUDE (file_pos, order_purchase_timestamp) FROM wide
