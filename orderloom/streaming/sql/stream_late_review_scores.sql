-- with: extract
SELECT f.order_id, coalesce(r.score, f.score) AS score, f.score AS previous_score, r.file_pos AS review_pos
FROM stored_fact_order f
LEFT JOIN (SELECT DISTINCT ON (id) id, score, file_pos
           FROM review_rows JOIN ids ON spelled = order_id WHERE score != -1 ORDER BY file_pos) r
       ON r.id = if(coalesce(f.score, -1) = -1, f.order_id, NULL)
