-- with: extract, wide, snapshot, load, sizes
SELECT table_name,
       if(table_name IN ('dim_order_status', 'dim_time', 'dim_customer'), all_rows, old_rows) AS rows_at_stop,
       all_rows AS rows_at_end, all_rows AS distinct_keys
FROM sizes
