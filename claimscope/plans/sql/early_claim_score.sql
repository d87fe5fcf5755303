-- Days from policy start to claim and the early-claim score.
-- Follows shared/scored_claims.sql
SELECT claim_id, days_since_start, score_timing FROM scored
