-- with: extract
WITH bought AS (
    SELECT customer_unique_id AS buyer_id, order_datetime,
           date_trunc('month', min(order_datetime) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM first_orders JOIN first_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_datetime IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_datetime)::INTEGER AS months_since,
       count(DISTINCT buyer_id) AS active_buyers, count(*) AS order_count, cohort_size,
       active_buyers / cohort_size AS retention
FROM bought
JOIN (SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size FROM bought GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
