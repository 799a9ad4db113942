-- with: extract, wide, snapshot, load
SELECT DISTINCT ON (order_id) * EXCLUDE (is_new, is_update),
       CASE WHEN is_new THEN 'inserted' WHEN is_update THEN 'updated' ELSE 'unchanged' END AS outcome
FROM flat_versions ORDER BY is_update DESC
