-- with: extract, wide, lookups
SELECT order_id, order_time_id FROM looked_up
