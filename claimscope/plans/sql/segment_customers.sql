-- Segment per customer from value and risk.
-- Follows shared/segmented_customers.sql
SELECT customer_id, lifetime_value, risk_score, segment FROM segmented
