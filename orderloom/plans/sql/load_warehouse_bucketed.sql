-- with: extract, wide, snapshot, load
SELECT * EXCLUDE (is_new) FROM fact
