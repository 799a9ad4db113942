-- with: star
SELECT customer_state, customer_city, count(*) AS order_count, count(DISTINCT order_customer_id) AS customer_count,
       sum(amount)::DECIMAL(20, 2) AS revenue,
       (sum(freight_value) FILTER (product_price IS NOT NULL))::DOUBLE
           / nullif(sum(product_price) FILTER (freight_value IS NOT NULL), 0) AS freight_ratio,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY customer_state), 0) AS state_share,
       (rank() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC))::INTEGER AS state_rank
FROM sales GROUP BY 1, 2
