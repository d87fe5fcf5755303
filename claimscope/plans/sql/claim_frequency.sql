-- Claims per year of tenure per customer.
-- Follows shared/segmented_customers.sql
SELECT customer_id, claim_frequency_per_year FROM valued
