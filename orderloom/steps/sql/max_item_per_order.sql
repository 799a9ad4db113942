-- with: extract
SELECT order_id, max(order_item_id) AS number_of_items FROM item_rows WHERE order_id IS NOT NULL GROUP BY order_id
