-- Lifetime value and loss ratio per customer.
-- Follows shared/segmented_customers.sql
SELECT customer_id, lifetime_value, loss_ratio FROM valued
