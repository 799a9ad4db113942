-- with: star
WITH days AS (
    SELECT order_date, count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
          FROM sales)
    LEFT JOIN sales USING (order_date)
    GROUP BY order_date
)
SELECT order_date, order_count, revenue, recent / 28 AS baseline,
       CASE WHEN recent IS NULL THEN NULL WHEN order_count * 28 > 3 * recent THEN 'peak'
            WHEN order_count * 28 * 3 < recent THEN 'drop' ELSE 'normal' END AS flag
FROM (SELECT *, if(count(*) OVER w = 28, sum(order_count) OVER w, NULL) AS recent
      FROM days WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
