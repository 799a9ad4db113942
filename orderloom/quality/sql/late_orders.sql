-- with: extract
SELECT *, date_diff('second', order_datetime, newest_seen) AS seconds_late
FROM (SELECT order_id, file_pos, order_datetime,
             max(order_datetime) OVER (ORDER BY file_pos ROWS UNBOUNDED PRECEDING) AS newest_seen
      FROM first_orders)
WHERE seconds_late > 604800
