-- The warehouse before a load is the snapshot.
old_status AS (FROM stored_dim_order_status),
old_time AS (FROM stored_dim_time),
old_customer AS (FROM stored_dim_customer),
old_product AS (FROM stored_dim_product),
old_method AS (FROM stored_dim_payment_method),
old_fact AS (FROM stored_fact_order)
