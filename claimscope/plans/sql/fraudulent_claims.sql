-- Confirmed fraud checks joined to every matching claim row and its policy.
WITH fraud_rows AS (
  SELECT f.detection_id, p.policy_type, p.customer_id, c.claim_amount,
         CASE WHEN regexp_full_match(f.detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f.detection_date, '%Y-%m-%d') AS DATE) END AS detection_date,
         COALESCE(NULLIF(f.detected_by, ''), 'AUTOMATED_SYSTEM') AS detected_by
  FROM fraud_detection f
  JOIN claims c ON f.claim_id = c.claim_id
  JOIN policies p ON c.policy_id = p.policy_id
  WHERE f.is_fraudulent
)
SELECT * FROM fraud_rows
