-- Customers per segment, largest first.
-- Follows shared/segmented_customers.sql
SELECT segment, count(*) AS customers FROM segmented GROUP BY segment ORDER BY customers DESC, segment
