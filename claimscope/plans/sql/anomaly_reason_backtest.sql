-- Claims, checks and frauds behind each anomaly reason.
-- Follows shared/scored_claims.sql
, verdicts AS (
  SELECT claim_id, bool_or(is_fraudulent) AS is_fraud FROM fraud_detection
  WHERE is_fraudulent IS NOT NULL GROUP BY claim_id
), per_claim AS (
  SELECT r.claim_id, any_value(r.anomaly_reasons) AS reasons, any_value(v.is_fraud) AS is_fraud
  FROM report r LEFT JOIN verdicts v ON v.claim_id = r.claim_id GROUP BY r.claim_id
)
SELECT reason, count(claim_id) AS claims, count(is_fraud) AS checked, count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE is_fraud) / nullif(count(is_fraud), 0) AS fraud_share,
       count(*) FILTER (WHERE is_fraud) / nullif((SELECT count(*) FILTER (WHERE is_fraud) FROM per_claim), 0) AS fraud_found
FROM unnest(['Multiple claims history', 'High claim-to-coverage ratio', 'Early claim after policy start',
             'Statistical outlier in claim amount', 'Normal']) t(reason)
LEFT JOIN per_claim ON list_contains(string_split(reasons, ', '), reason)
GROUP BY reason
