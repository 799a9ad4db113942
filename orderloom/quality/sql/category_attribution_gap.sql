-- with: extract, wide
SELECT coalesce(product_category_name, 'Not informed') AS product_category,
       coalesce(sum(payment_value), 0) AS credited_value,
       coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS actual_value,
       credited_value - actual_value AS gap
FROM (SELECT product_id, price, freight_value FROM distinct_items SEMI JOIN wide USING (order_id)
      UNION ALL BY NAME
      SELECT product_id, payment_value FROM wide SEMI JOIN item_rows USING (order_id))
LEFT JOIN first_products USING (product_id)
GROUP BY 1
