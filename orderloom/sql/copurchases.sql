-- Each order's distinct products, and all pairs of them in both directions.
baskets AS (SELECT DISTINCT order_id, product_id FROM item_rows WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY 1, 2
)
