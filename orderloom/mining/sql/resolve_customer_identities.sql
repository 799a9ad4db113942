-- with: extract
WITH RECURSIVE
listings AS (SELECT DISTINCT customer_id, customer_unique_id FROM customer_rows WHERE customer_id IS NOT NULL),
reaches (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM listings
    UNION
    SELECT origin, other.customer_id
    FROM reaches JOIN listings USING (customer_id) JOIN listings other USING (customer_unique_id)
),
identities AS (SELECT customer_id, min(origin) AS identity_id FROM reaches GROUP BY 1)
SELECT customer_id, identity_id, account_count, buyer_id_count
FROM identities
JOIN (SELECT identity_id, count(DISTINCT customer_id) AS account_count,
             count(DISTINCT customer_unique_id) AS buyer_id_count
      FROM identities JOIN listings USING (customer_id) GROUP BY 1) USING (identity_id)
