-- Anomaly reasons per claim row, in fixed order, or Normal.
-- Follows shared/scored_claims.sql
SELECT claim_id, anomaly_reasons, reason_count FROM report
