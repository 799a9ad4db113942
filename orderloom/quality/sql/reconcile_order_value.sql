-- with: extract, wide
SELECT order_id, payment_value AS formula_value, item_total, paid_total,
       payment_value - item_total AS formula_gap, paid_total - item_total AS paid_gap
FROM wide
LEFT JOIN (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS item_total
           FROM distinct_items GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, coalesce(sum(paid_amount), 0) AS paid_total
           FROM distinct_payments GROUP BY order_id) USING (order_id)
