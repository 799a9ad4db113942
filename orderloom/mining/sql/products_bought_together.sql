-- with: extract, copurchases
WITH sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT pairs.*, a.n AS orders_a, b.n AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 2
