-- with: extract
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_from
FROM (SELECT order_id, order_status AS to_status,
             lag(order_status) OVER (PARTITION BY order_id ORDER BY file_pos) AS from_status
      FROM order_rows WHERE order_id IS NOT NULL AND order_status IS NOT NULL)
WHERE from_status != to_status
GROUP BY from_status, to_status
