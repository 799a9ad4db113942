-- with: extract
SELECT order_id, order_purchase_timestamp, order_datetime FROM first_orders
