-- with: star
SELECT order_id, customer_state, payment_value,
       (row_number() OVER (stratum ORDER BY md5(order_id), order_id))::INTEGER AS draw_no,
       count(*) OVER stratum / least(count(*) OVER stratum, 100) AS weight
FROM sales
WINDOW stratum AS (PARTITION BY customer_state)
QUALIFY draw_no <= 100
