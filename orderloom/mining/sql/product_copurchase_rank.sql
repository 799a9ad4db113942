-- with: extract, copurchases
WITH RECURSIVE
links AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS share,
           (SELECT count(DISTINCT product_a) FROM pairs) AS n
    FROM pairs
),
ranks (iteration, product_id, neighbour_count, centrality) AS (
    SELECT 0, product_a, count(*), 1 / n FROM links GROUP BY product_a, n
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15::DOUBLE / n + 0.85 * sum(centrality * share)
    FROM ranks JOIN links ON product_a = product_id
    WHERE iteration < 10
    GROUP BY iteration, product_b, n
)
SELECT product_id, neighbour_count, centrality FROM ranks WHERE iteration = 10
