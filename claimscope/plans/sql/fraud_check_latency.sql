-- Median days from claim to confirmed detection and backdated share per method.
WITH rows AS (
  SELECT COALESCE(NULLIF(f.detected_by, ''), 'AUTOMATED_SYSTEM') AS detected_by,
         date_diff('day', CASE WHEN regexp_full_match(c.claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(f.detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f.detection_date, '%Y-%m-%d') AS DATE) END) AS days
  FROM fraud_detection f
  JOIN claims c ON f.claim_id = c.claim_id
  JOIN policies p ON c.policy_id = p.policy_id
  WHERE f.is_fraudulent
)
SELECT detected_by, count(*) AS fraud_rows, count(days) AS dated_rows,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days,
       CASE WHEN count(days) > 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE days < 0) * 100 AS DECIMAL(38,2))) * ((2 * abs(CAST(CAST(count(*) FILTER (WHERE days < 0) * 100 AS DECIMAL(38,2)) * 100 AS HUGEINT)) + count(days)) // (2 * count(days))) AS DOUBLE) / 100 END AS backdated_share
FROM rows GROUP BY detected_by ORDER BY fraud_rows DESC, detected_by
