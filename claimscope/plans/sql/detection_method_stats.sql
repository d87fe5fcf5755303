-- Fraud rows, rounded mean amount and rounded share per detection method.
WITH fraud_rows AS (
  SELECT f.detection_id, p.policy_type, p.customer_id, c.claim_amount,
         CASE WHEN regexp_full_match(f.detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f.detection_date, '%Y-%m-%d') AS DATE) END AS detection_date,
         COALESCE(NULLIF(f.detected_by, ''), 'AUTOMATED_SYSTEM') AS detected_by
  FROM fraud_detection f
  JOIN claims c ON f.claim_id = c.claim_id
  JOIN policies p ON c.policy_id = p.policy_id
  WHERE f.is_fraudulent
), stats AS (
  SELECT detected_by, count(*) AS total_frauds_detected,
         CASE WHEN count(claim_amount) > 0 THEN CAST(sign(sum(claim_amount)) * ((2 * abs(CAST(sum(claim_amount) * 100 AS HUGEINT)) + count(claim_amount)) // (2 * count(claim_amount))) AS DOUBLE) / 100 END AS avg_fraud_amount,
         CASE WHEN (SELECT count(*) FROM fraud_rows) > 0 THEN CAST(sign(CAST(count(*) * 100 AS DECIMAL(38,2))) * ((2 * abs(CAST(CAST(count(*) * 100 AS DECIMAL(38,2)) * 100 AS HUGEINT)) + (SELECT count(*) FROM fraud_rows)) // (2 * (SELECT count(*) FROM fraud_rows))) AS DOUBLE) / 100 END AS fraud_catch_rate
  FROM fraud_rows GROUP BY detected_by
)
SELECT detected_by, total_frauds_detected, avg_fraud_amount, fraud_catch_rate FROM stats
