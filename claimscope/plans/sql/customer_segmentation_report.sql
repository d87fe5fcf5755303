-- The customer segmentation report in id order.
-- Follows shared/segmented_customers.sql
SELECT customer_id, lifetime_value, loss_ratio, risk_score, segment FROM segmented ORDER BY customer_id
