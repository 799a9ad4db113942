-- with: extract
SELECT id AS order_id, arg_min(order_status, file_pos) AS first_status,
       arg_max(order_status, file_pos) AS current_status, max(file_pos) AS last_pos, count(*) AS row_count
FROM order_rows JOIN ids ON spelled = order_id
WHERE order_status IS NOT NULL
GROUP BY id
