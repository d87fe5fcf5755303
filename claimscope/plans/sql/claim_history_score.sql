-- Claim rows of the same customer and the history score.
-- Follows shared/scored_claims.sql
SELECT claim_id, customer_id, customer_claims, score_history FROM scored
