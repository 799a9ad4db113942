-- with: extract
SELECT file_pos, order_id, score FROM review_rows
