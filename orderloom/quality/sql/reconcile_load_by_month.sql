-- with: extract, wide, snapshot, load
SELECT date_trunc('month', order_datetime)::DATE AS month_start, count(*) AS source_orders,
       count(*) FILTER (is_stored) AS already_stored, count(*) FILTER (is_inserted) AS inserted,
       count(*) FILTER (NOT is_stored AND NOT is_inserted) AS rejected,
       coalesce(sum(payment_value), 0) AS source_value,
       coalesce(sum(round(payment_value, 2)) FILTER (is_inserted), 0)::DECIMAL(20, 2) AS inserted_value
FROM (SELECT *, NOT is_stored AND reasons IS NULL AS is_inserted FROM checked)
GROUP BY 1
