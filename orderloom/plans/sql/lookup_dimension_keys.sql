-- with: extract, wide, lookups
SELECT * FROM looked_up
