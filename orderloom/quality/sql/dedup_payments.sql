-- with: extract
SELECT *, count(*) OVER w AS copies
FROM payment_rows
WINDOW w AS (PARTITION BY order_id, payment_sequential, payment_type)
QUALIFY file_pos = min(file_pos) OVER w
