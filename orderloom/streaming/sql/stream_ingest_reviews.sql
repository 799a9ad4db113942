-- with: extract
SELECT DISTINCT ON (review_id) review_id, file_pos, order_id, coalesce(score, -1) AS score, created_at
FROM review_rows WHERE review_id IS NOT NULL ORDER BY file_pos
