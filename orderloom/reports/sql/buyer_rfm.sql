-- with: extract
WITH buyers AS (
    SELECT customer_unique_id AS buyer_id,
           (max(max(order_datetime)::DATE) OVER () - max(order_datetime)::DATE)::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(paid_amount), 0) AS paid_total
    FROM first_orders JOIN first_customers USING (customer_id) LEFT JOIN distinct_payments USING (order_id)
    WHERE customer_unique_id IS NOT NULL AND order_datetime IS NOT NULL
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_total) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
