-- with: extract, wide
SELECT order_datetime::DATE AS order_date, customer_state, count(*) AS order_count,
       max(order_datetime) AS last_purchase
FROM wide WHERE order_datetime IS NOT NULL GROUP BY 1, 2
