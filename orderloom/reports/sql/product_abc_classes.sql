SELECT product_id, order_count, revenue, rank_no, running::DOUBLE / total AS cumulative_share,
       CASE WHEN running - revenue < 0.8 * total THEN 'A' WHEN running - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS rank_no, sum(revenue) OVER w AS running, sum(revenue) OVER () AS total
      FROM (SELECT order_product_id AS product_id, count(*) AS order_count,
                   sum(payment_value)::DECIMAL(20, 2) AS revenue
            FROM stored_fact_order WHERE order_product_id IS NOT NULL GROUP BY 1 HAVING revenue > 0)
      WINDOW w AS (ORDER BY revenue DESC, product_id))
