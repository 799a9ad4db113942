-- with: star
WITH quartiles AS (
    SELECT product_category, prices[ceil(len(prices) / 4)::INTEGER] AS q1,
           prices[ceil(3 * len(prices) / 4)::INTEGER] AS q3
    FROM (SELECT product_category, list(product_price ORDER BY product_price) AS prices
          FROM sales WHERE product_price IS NOT NULL GROUP BY 1)
)
SELECT order_id, product_category, product_price, q1, q3, if(product_price < q1, 'low', 'high') AS direction
FROM sales JOIN quartiles USING (product_category)
WHERE product_price NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
