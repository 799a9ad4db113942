-- with: extract
SELECT order_id, coalesce(payment_method, 'Not defined') AS payment_method,
       arg_min(coalesce(payment_installments, -1), file_pos) AS installments, count(*) AS payment_count,
       coalesce(sum(paid_amount), 0) AS paid_total
FROM distinct_payments JOIN payment_labels USING (order_id)
GROUP BY 1, 2
