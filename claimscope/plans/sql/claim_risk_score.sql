-- Risk components and total per claim row.
-- Follows shared/scored_claims.sql
SELECT claim_id, score_coverage, score_timing, score_history, risk_score FROM report
