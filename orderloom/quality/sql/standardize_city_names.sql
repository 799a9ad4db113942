-- with: extract
SELECT customer_state, customer_city, city_key,
       first_value(customer_city) OVER (PARTITION BY customer_state, city_key ORDER BY customers DESC, customer_city)
           AS standard_city,
       customers
FROM (SELECT customer_state, customer_city, count(*) AS customers,
             trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS city_key
      FROM first_customers WHERE customer_city IS NOT NULL GROUP BY customer_state, customer_city)
