-- Customers with registration dates parsed from exact ISO text.
SELECT customer_id, name, age, email, city, CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date FROM customers
