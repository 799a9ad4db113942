-- with: extract, wide, snapshot, load
SELECT i.order_key AS order_id, order_item_id, d.product_id, round(price, 2)::DECIMAL(10, 2) AS product_price,
       round(i.freight_value, 2)::DECIMAL(10, 2) AS freight_value, d.product_category, order_datetime
FROM (SELECT DISTINCT ON (id, order_item_id) id AS order_key, item_rows.*
      FROM item_rows JOIN ids ON spelled = order_id WHERE order_item_id IS NOT NULL ORDER BY file_pos) i
JOIN loaded ON loaded.order_id = i.order_key
LEFT JOIN ids p ON p.spelled = i.product_id
LEFT JOIN dim_product d ON d.product_id = p.id
WHERE (i.product_id IS NULL OR d.product_id IS NOT NULL)
  AND round(greatest(abs(price), abs(i.freight_value), 0), 2) < 100000000
