-- with: star
SELECT customer_state, order_year,
       (row_number() OVER (market ORDER BY sum(amount) DESC, product_category))::INTEGER AS rank_no,
       product_category, count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER market, 0) AS revenue_share
FROM sales
WHERE customer_state IS NOT NULL AND order_year IS NOT NULL AND product_category IS NOT NULL
GROUP BY customer_state, order_year, product_category
WINDOW market AS (PARTITION BY customer_state, order_year)
QUALIFY rank_no <= 5
