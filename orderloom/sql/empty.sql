-- The warehouse before a load is empty.
old_status AS (FROM stored_dim_order_status WHERE false),
old_time AS (FROM stored_dim_time WHERE false),
old_customer AS (FROM stored_dim_customer WHERE false),
old_product AS (FROM stored_dim_product WHERE false),
old_method AS (FROM stored_dim_payment_method WHERE false),
old_fact AS (FROM stored_fact_order WHERE false)
