-- The claim anomaly report in report order.
-- Follows shared/scored_claims.sql
SELECT claim_id, risk_score, is_outlier, anomaly_reasons FROM report
ORDER BY greatest(reason_count, 1) DESC, risk_score DESC, claim_id
