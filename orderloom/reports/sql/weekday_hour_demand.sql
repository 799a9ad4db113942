-- with: star
SELECT isodow(slot)::INTEGER AS weekday_no, hour(slot)::INTEGER AS hour_of_day, dayname(slot) AS day_name,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS order_share
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) any_week (slot)
LEFT JOIN sales ON isodow(order_datetime) = isodow(slot) AND hour(order_datetime) = hour(slot)
GROUP BY slot
