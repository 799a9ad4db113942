-- with: extract, wide, lookups
SELECT order_id, payment_method_id FROM looked_up
