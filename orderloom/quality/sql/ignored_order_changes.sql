-- with: extract, wide, star
SELECT s.order_id, v.*
FROM sales s JOIN keyed k ON k.order_key = s.order_id AND NOT is_repeat,
     (VALUES ('score', s.score::VARCHAR, k.score::VARCHAR),
             ('payment_value', s.payment_value::VARCHAR, round(k.payment_value, 2)::VARCHAR),
             ('product_price', s.product_price::VARCHAR, round(k.product_price, 2)::VARCHAR),
             ('freight_value', s.freight_value::VARCHAR, round(k.freight_value, 2)::VARCHAR),
             ('installments', s.installments::VARCHAR, k.installments::VARCHAR),
             ('number_of_items', s.number_of_items::VARCHAR, k.number_of_items::VARCHAR),
             ('order_status', s.order_status, k.order_status),
             ('payment_method', s.payment_method, k.payment_method)) v (field_name, stored_value, source_value)
WHERE stored_value IS DISTINCT FROM source_value
