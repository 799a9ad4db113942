-- with: extract, wide, snapshot, load, sizes
SELECT 1 AS run_no, table_name, old_rows AS rows_before, all_rows - old_rows AS rows_inserted, all_rows AS rows_after
FROM sizes
UNION ALL
SELECT 2, table_name, all_rows, 0, all_rows FROM sizes
