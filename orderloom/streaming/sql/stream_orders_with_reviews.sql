-- with: extract
SELECT o.order_id, order_datetime, r.file_pos AS review_pos, if(r.file_pos IS NULL, NULL, coalesce(score, -1)) AS score,
       date_diff('second', order_datetime, created_at) AS seconds_to_review
FROM first_orders o
LEFT JOIN review_rows r
       ON r.order_id = o.order_id AND created_at BETWEEN order_datetime AND order_datetime + INTERVAL 30 DAY
WHERE order_datetime IS NOT NULL
