-- with: extract
SELECT order_id, file_pos, customer_id, order_status, order_purchase_timestamp, copies, versions
FROM order_rows
JOIN (SELECT min(file_pos) AS file_pos, count(*) AS copies,
             count(DISTINCT [customer_id, order_status, order_purchase_timestamp]) AS versions
      FROM order_rows GROUP BY order_id) USING (file_pos)
