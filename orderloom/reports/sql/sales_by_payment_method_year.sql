-- with: extract, wide
SELECT payment_method, year(order_datetime)::INTEGER AS order_year, count(*) AS order_count,
       count(payment_value) AS valued_orders, coalesce(sum(round(payment_value, 2)), 0) AS revenue
FROM wide GROUP BY 1, 2
