-- with: extract, wide, snapshot, load
SELECT file_pos, order_id, reasons IS NULL AS loaded
FROM checked
WHERE NOT is_stored
  AND (reasons IS NOT NULL
       OR product_id IS NOT NULL AND NOT EXISTS (FROM old_product d WHERE d.product_id = product_key))
UNION ALL
SELECT file_pos, NULL, false FROM order_rows WHERE order_id IS NULL
