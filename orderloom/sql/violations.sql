-- What the three checks before a load find.
listings AS (SELECT DISTINCT ON (customer_id, customer_unique_id) * FROM customer_rows ORDER BY file_pos),
key_violations AS (
    SELECT table_name, id AS key_value, count(*) AS staged_rows
    FROM (SELECT 'fact_order' AS table_name, order_id AS spelled
          FROM first_orders LEFT JOIN listings USING (customer_id) LEFT JOIN review_rows USING (order_id)
          UNION ALL
          SELECT 'dim_customer', customer_id
          FROM (SELECT DISTINCT customer_id, coalesce(customer_city, 'Not informed'),
                                coalesce(customer_state, 'Not informed')
                FROM first_orders LEFT JOIN listings USING (customer_id))
          UNION ALL
          SELECT 'dim_product', product_id FROM first_products)
    JOIN ids USING (spelled)
    ANTI JOIN (SELECT 'fact_order' AS table_name, order_id AS id FROM old_fact
               UNION ALL SELECT 'dim_customer', customer_id FROM old_customer
               UNION ALL SELECT 'dim_product', product_id FROM old_product) USING (table_name, id)
    GROUP BY ALL HAVING count(*) > 1
),
foreign_key_violations AS (
    SELECT order_id, dimension_name, unmatched_value
    FROM checked, (VALUES ('dim_customer', customer_id, has_customer),
                          ('dim_product', product_id, has_product),
                          ('dim_order_status', order_status, status_id IS NOT NULL),
                          ('dim_payment_method', payment_method, method_id IS NOT NULL)
                  ) v (dimension_name, unmatched_value, is_member)
    WHERE NOT is_stored AND NOT is_member AND unmatched_value IS NOT NULL
),
domain_violations AS (
    SELECT 'order' AS entity, order_id AS key_value, column_name, problem
    FROM checked, (VALUES ('order_id', 'malformed', order_key IS NULL),
                          ('product_id', 'malformed', product_id IS NOT NULL AND product_key IS NULL),
                          ('order_datetime', 'malformed', bad_timestamp),
                          ('order_status', 'too_long', length(rtrim(order_status, ' ')) > 40),
                          ('payment_method', 'too_long', length(rtrim(payment_method, ' ')) > 50),
                          ('payment_value', 'out_of_range', abs(round(payment_value, 2)) >= 100000000),
                          ('product_price', 'out_of_range', abs(round(product_price, 2)) >= 100000000),
                          ('freight_value', 'out_of_range', abs(round(freight_value, 2)) >= 100000000),
                          ('installments', 'out_of_range', installments NOT BETWEEN -32768 AND 32767),
                          ('number_of_items', 'out_of_range', number_of_items NOT BETWEEN -32768 AND 32767)
                  ) v (column_name, problem, fails)
    WHERE fails AND NOT is_stored
    UNION
    SELECT 'customer', customer_id, column_name, problem
    FROM keyed, (VALUES ('customer_id', if(customer_id IS NULL, 'missing', 'malformed'), customer_key IS NULL),
                        ('customer_city', 'too_long', length(rtrim(customer_city, ' ')) > 80),
                        ('customer_state', 'too_long', length(rtrim(customer_state, ' ')) > 2)
                ) v (column_name, problem, fails)
    WHERE fails AND NOT EXISTS (FROM old_customer d WHERE d.customer_id = customer_key)
    UNION
    SELECT 'product', product_id, column_name, problem
    FROM (SELECT DISTINCT ON (product_id) * FROM product_rows LEFT JOIN ids ON spelled = product_id ORDER BY file_pos),
         (VALUES ('product_id', if(product_id IS NULL, 'missing', 'malformed'), id IS NULL),
                 ('product_category', 'too_long', length(rtrim(product_category_name, ' ')) > 80)
         ) v (column_name, problem, fails)
    WHERE fails AND NOT EXISTS (FROM old_product d WHERE d.product_id = id)
)
