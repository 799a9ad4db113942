-- Each order's member ids in the stored dimensions.
looked_up AS (
    SELECT order_id,
           (SELECT min(status_id) FROM stored_dim_order_status d
            WHERE d.order_status IS NOT DISTINCT FROM k.order_status) AS status_id,
           (SELECT min(order_time_id) FROM stored_dim_time d
            WHERE d.order_datetime IS NOT DISTINCT FROM k.order_datetime AND NOT bad_timestamp) AS order_time_id,
           (SELECT min(payment_method_id) FROM stored_dim_payment_method d
            WHERE d.payment_method = k.payment_method) AS payment_method_id
    FROM keyed k
)
