-- with: extract
SELECT * FROM item_rows
