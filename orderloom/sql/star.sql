-- The stored orders with the attributes of all their dimensions. `amount` is the order's value, or 0.
sales AS (
    SELECT f.*, t.* EXCLUDE (order_time_id), customer_city, customer_state, product_category, payment_method,
           order_status, coalesce(payment_value, 0) AS amount, date_trunc('month', order_date)::DATE AS month_start
    FROM stored_fact_order f
    LEFT JOIN stored_dim_time t USING (order_time_id)
    LEFT JOIN stored_dim_customer ON customer_id = order_customer_id
    LEFT JOIN stored_dim_product ON product_id = order_product_id
    LEFT JOIN stored_dim_payment_method ON payment_method_id = order_payment_method_id
    LEFT JOIN stored_dim_order_status ON status_id = order_status_id
)
