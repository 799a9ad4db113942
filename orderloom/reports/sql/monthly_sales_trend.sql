-- with: star
WITH months AS (
    SELECT month_start, count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE month_start IS NOT NULL GROUP BY month_start
)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY year(m.month_start) ORDER BY m.month_start))::DECIMAL(20, 2) AS ytd_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS month_growth,
       (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) AS year_growth
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 1 YEAR
