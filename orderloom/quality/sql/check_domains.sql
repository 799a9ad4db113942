-- with: extract, wide, snapshot, load, violations
SELECT * FROM domain_violations
