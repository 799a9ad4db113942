-- with: extract
SELECT field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
       count(*) AS doc_count, count(*) / (SELECT count(*) FROM review_objects) AS doc_share, min(file_pos) AS first_pos
FROM review_objects, json_each(body) field
GROUP BY 1, 2
