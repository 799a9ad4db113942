-- with: extract
SELECT source_column, raw_value, id AS canonical_id,
       CASE WHEN id IS NOT NULL THEN 'ok' WHEN raw_value IS NULL THEN 'missing' ELSE 'malformed' END AS verdict,
       count(*) AS row_count, if(id IS NULL, NULL, count(*) OVER (PARTITION BY source_column, id)) AS spellings
FROM (SELECT 'raw_orders.order_id' AS source_column, order_id AS raw_value FROM order_rows
      UNION ALL SELECT 'raw_orders.customer_id', customer_id FROM order_rows
      UNION ALL SELECT 'raw_order_items.product_id', product_id FROM item_rows
      UNION ALL SELECT 'raw_products.product_id', product_id FROM product_rows)
LEFT JOIN ids ON spelled = raw_value
GROUP BY source_column, raw_value, id
