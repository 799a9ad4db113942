-- with: star
SELECT order_id, score, payment_value, product_price, freight_value, installments, number_of_items, order_datetime,
       order_customer_id AS customer_id, customer_city, customer_state, order_product_id AS product_id,
       product_category, payment_method, order_status,
       coalesce(strftime(order_datetime, '%Y-%m'), 'unknown') AS month_key
FROM sales
