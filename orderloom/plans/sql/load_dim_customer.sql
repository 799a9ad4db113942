-- with: extract, wide, snapshot, load
SELECT * FROM dim_customer
