-- with: extract, wide, snapshot, load
SELECT file_pos, order_id, reasons FROM checked WHERE reasons IS NOT NULL AND NOT is_stored
UNION ALL
SELECT file_pos, NULL, 'missing_order_id' FROM order_rows WHERE order_id IS NULL
