-- Fraud rows per detection month of 2024, all twelve months.
WITH fraud_rows AS (
  SELECT f.detection_id, p.policy_type, p.customer_id, c.claim_amount,
         CASE WHEN regexp_full_match(f.detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f.detection_date, '%Y-%m-%d') AS DATE) END AS detection_date,
         COALESCE(NULLIF(f.detected_by, ''), 'AUTOMATED_SYSTEM') AS detected_by
  FROM fraud_detection f
  JOIN claims c ON f.claim_id = c.claim_id
  JOIN policies p ON c.policy_id = p.policy_id
  WHERE f.is_fraudulent
), trend AS (
  SELECT strftime(make_date(2024, m, 1), '%Y-%m') AS month_year,
         (SELECT count(*) FROM fraud_rows
          WHERE detection_date >= make_date(2024, m, 1)
            AND detection_date < make_date(2024, m, 1) + INTERVAL 1 MONTH) AS frauds
  FROM range(1, 13) t(m)
)
SELECT month_year, frauds FROM trend ORDER BY month_year
