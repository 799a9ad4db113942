SELECT product_category, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (order_id IS NULL) AS unsold_products, count(order_id) AS order_count,
       coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS revenue,
       median(payment_value::DECIMAL(12, 3))::DOUBLE AS median_order_value,
       count(*) FILTER (score BETWEEN 1 AND 5) AS rated_orders, avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score
FROM stored_dim_product LEFT JOIN stored_fact_order ON order_product_id = product_id
GROUP BY product_category
