-- with: extract
WITH RECURSIVE
sold AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM item_rows JOIN first_products USING (product_id)
    WHERE order_id IS NOT NULL AND product_category_name IS NOT NULL
),
held (categories, order_id, baskets) AS (
    SELECT []::VARCHAR[], order_id, count(*) OVER () FROM sold GROUP BY order_id
    UNION ALL
    SELECT list_append(categories, category), order_id, baskets
    FROM held JOIN sold USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) * 1000 >= greatest(5000, baskets)
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS order_count, count(*) / baskets AS support
FROM held WHERE len(categories) > 0 GROUP BY categories, baskets
