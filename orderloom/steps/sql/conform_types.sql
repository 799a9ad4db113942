-- with: extract, wide
SELECT order_id, score,
       TRY_CAST(round(payment_value, 2) AS DECIMAL(10, 2)) AS payment_value,
       TRY_CAST(round(product_price, 2) AS DECIMAL(10, 2)) AS product_price,
       TRY_CAST(round(freight_value, 2) AS DECIMAL(10, 2)) AS freight_value,
       TRY_CAST(installments AS SMALLINT) AS installments, TRY_CAST(number_of_items AS SMALLINT) AS number_of_items
FROM wide
