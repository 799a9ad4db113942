-- with: star
SELECT order_year, payment_type, count(*) AS order_count, count(*) FILTER (len(pieces) > 1) AS mixed_orders,
       sum(amount)::DECIMAL(20, 2) AS revenue, count(*) FILTER (installments > 1) AS installment_orders,
       avg(installments) FILTER (installments >= 1) AS mean_installments
FROM (SELECT *, list_distinct(string_split(payment_method, ', ')) AS pieces, unnest(pieces) AS payment_type FROM sales)
GROUP BY 1, 2
