-- Claim rows flagged strictly outside their policy type's fences.
-- Follows shared/scored_claims.sql
SELECT claim_id, policy_type, claim_amount, is_outlier FROM scored
