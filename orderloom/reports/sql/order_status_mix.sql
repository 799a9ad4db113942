-- with: star
SELECT month_start, order_status, count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS order_share
FROM sales GROUP BY 1, 2
