-- Weighted min-max scaled customer risk.
-- Follows shared/segmented_customers.sql
SELECT customer_id, risk_score FROM risk
