-- Top detection methods with the book-wide fraud summaries repeated on each row.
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
), trend AS (
  SELECT strftime(make_date(2024, m, 1), '%Y-%m') AS month_year,
         (SELECT count(*) FROM fraud_rows
          WHERE detection_date >= make_date(2024, m, 1)
            AND detection_date < make_date(2024, m, 1) + INTERVAL 1 MONTH) AS frauds
  FROM range(1, 13) t(m)
)
SELECT detected_by AS detection_method, total_frauds_detected, fraud_catch_rate, avg_fraud_amount,
       (SELECT policy_type FROM fraud_rows GROUP BY policy_type
        ORDER BY count(*) DESC, policy_type NULLS LAST LIMIT 1) AS most_fraud_prone_policy_type,
       (SELECT string_agg(CAST(customer_id AS VARCHAR), ',' ORDER BY customer_id)
        FROM (SELECT customer_id FROM fraud_rows WHERE customer_id IS NOT NULL
              GROUP BY customer_id HAVING count(*) >= 2)) AS high_risk_customers,
       (SELECT string_agg(month_year || ':' || CAST(frauds AS VARCHAR), ';' ORDER BY month_year)
        FROM trend) AS monthly_fraud_trend_2024
FROM stats
WHERE fraud_catch_rate = (SELECT max(fraud_catch_rate) FROM stats)
ORDER BY total_frauds_detected DESC, fraud_catch_rate DESC, detected_by
