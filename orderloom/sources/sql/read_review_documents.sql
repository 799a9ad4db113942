-- with: extract
SELECT file_pos, review_id, order_id, coalesce(score, -1) AS score, created_at, review_comment, false AS is_corrupt
FROM review_rows
UNION ALL BY NAME
SELECT file_pos, true AS is_corrupt FROM raw_reviews ANTI JOIN review_rows USING (file_pos)
