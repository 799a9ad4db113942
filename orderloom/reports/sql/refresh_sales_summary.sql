-- with: extract, wide, snapshot, load
SELECT date_trunc('month', order_date)::DATE AS month_start, customer_state, count(*) AS order_count,
       coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS revenue, count(*) FILTER (fact.is_new) AS orders_added
FROM fact LEFT JOIN dim_time USING (order_time_id) LEFT JOIN dim_customer ON customer_id = order_customer_id
GROUP BY 1, 2
