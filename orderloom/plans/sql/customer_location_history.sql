-- with: extract
WITH places AS (
    SELECT customer_id, coalesce(customer_city, 'Not informed') AS customer_city,
           coalesce(customer_state, 'Not informed') AS customer_state, file_pos
    FROM (SELECT *, NULL AS file_pos FROM stored_dim_customer
          UNION ALL
          SELECT id, customer_city, customer_state, file_pos FROM customer_rows JOIN ids ON spelled = customer_id)
),
moves AS (
    FROM places
    QUALIFY [customer_city, customer_state] IS DISTINCT FROM
            lag([customer_city, customer_state]) OVER (PARTITION BY customer_id ORDER BY file_pos NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, customer_city, customer_state,
       file_pos AS from_pos, lead(file_pos) OVER w AS to_pos, lead(file_pos) OVER w IS NULL AS is_current
FROM moves
WINDOW w AS (PARTITION BY customer_id ORDER BY file_pos NULLS FIRST)
