-- with: extract, wide, lookups
SELECT order_id, status_id FROM looked_up
