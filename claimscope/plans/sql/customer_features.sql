-- Per-customer features from the customer master rows as of 2025-08-11.
-- Follows shared/segmented_customers.sql
SELECT customer_id, first_policy_start, total_claims, total_claim_amount, fraud_claims,
       policy_tenure_days, policy_tenure_years, annual_premium_sum FROM features
