-- The three riskiest customers.
-- Follows shared/segmented_customers.sql
SELECT customer_id, lifetime_value, loss_ratio, risk_score, segment FROM segmented
ORDER BY risk_score DESC, customer_id LIMIT 3
