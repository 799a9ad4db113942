-- with: star
SELECT grouping(customer_state, product_category, payment_method, order_status)::INTEGER AS rolled_up,
       customer_state, product_category, payment_method, order_status, count(*) AS order_count,
       count(DISTINCT order_customer_id) AS customer_count, sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY CUBE (customer_state, product_category, payment_method, order_status)
HAVING count(*) > 0
