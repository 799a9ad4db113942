-- with: extract
SELECT * FROM payment_labels
