-- Claim amount over coverage, scored up to 50.
-- Follows shared/scored_claims.sql
SELECT claim_id, coverage_ratio, score_coverage FROM scored
