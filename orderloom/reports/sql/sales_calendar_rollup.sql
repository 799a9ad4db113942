-- with: star
SELECT (3 - grouping(order_year) - grouping(order_trimester) - grouping(order_month))::INTEGER AS depth,
       order_year, order_trimester, order_month, count(*) AS order_count,
       coalesce(sum(number_of_items), 0)::BIGINT AS item_count, sum(amount)::DECIMAL(20, 2) AS revenue,
       sum(payment_value)::DOUBLE / count(payment_value) AS mean_order_value
FROM sales
GROUP BY ROLLUP (order_year, order_trimester, order_month)
HAVING count(*) > 0
