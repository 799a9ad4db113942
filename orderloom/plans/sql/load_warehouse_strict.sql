-- with: extract, wide, snapshot, load, sizes, violations
WITH checks AS (
    SELECT 'check_keys' AS check_name, count(*) AS violations FROM key_violations
    UNION ALL SELECT 'check_foreign_keys', count(*) FROM foreign_key_violations
    UNION ALL SELECT 'check_domains', count(*) FROM domain_violations
    UNION ALL SELECT 'missing_order_id', count(*) FROM order_rows WHERE order_id IS NULL
)
SELECT check_name, violations, "committed",
       (sum(if("committed", all_rows, old_rows)) FILTER (table_name = 'fact_order'))::BIGINT AS fact_rows,
       (sum(if("committed", all_rows, old_rows)) FILTER (table_name != 'fact_order'))::BIGINT AS dimension_rows
FROM (SELECT *, max(violations) OVER () = 0 AS "committed" FROM checks), sizes
GROUP BY ALL
