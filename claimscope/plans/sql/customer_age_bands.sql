-- Customers per age band in band order.
SELECT age_group, count(*) AS customers
FROM (SELECT CASE WHEN age BETWEEN 18 AND 30 THEN 'Young' WHEN age BETWEEN 31 AND 50 THEN 'Middle-aged' WHEN age >= 51 THEN 'Senior' ELSE 'Other' END AS age_group FROM customers)
GROUP BY age_group ORDER BY CASE age_group WHEN 'Young' THEN 0 WHEN 'Middle-aged' THEN 1 WHEN 'Senior' THEN 2 ELSE 3 END
