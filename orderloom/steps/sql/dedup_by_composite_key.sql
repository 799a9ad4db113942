-- with: extract
SELECT DISTINCT ON (customer_id, customer_unique_id) * FROM customer_rows ORDER BY file_pos
