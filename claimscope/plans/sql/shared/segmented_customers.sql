WITH master AS (
  SELECT cu.customer_id, p.policy_id, p.annual_premium, p.status AS policy_status,
         CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END AS start_date, c.claim_id, c.claim_amount, f.is_fraudulent
  FROM customers cu
  LEFT JOIN policies p ON p.customer_id = cu.customer_id
  LEFT JOIN claims c ON c.policy_id = p.policy_id
  LEFT JOIN fraud_detection f ON f.claim_id = c.claim_id
), active AS (
  SELECT customer_id, sum(annual_premium) AS premium FROM policies
  WHERE status = 'ACTIVE' AND customer_id IS NOT NULL GROUP BY customer_id
), features AS (
  SELECT m.customer_id, min(m.start_date) AS first_policy_start,
         count(DISTINCT m.claim_id) AS total_claims,
         COALESCE(sum(m.claim_amount), 0) AS total_claim_amount,
         count(*) FILTER (WHERE m.is_fraudulent) AS fraud_claims,
         date_diff('day', min(m.start_date), DATE '2025-08-11') AS policy_tenure_days,
         date_diff('day', min(m.start_date), DATE '2025-08-11') / 365.25 AS policy_tenure_years,
         COALESCE(any_value(a.premium), 0) AS annual_premium_sum
  FROM master m LEFT JOIN active a ON a.customer_id = m.customer_id
  GROUP BY m.customer_id
), valued AS (
  SELECT *, annual_premium_sum - total_claim_amount AS lifetime_value,
         CASE WHEN annual_premium_sum <> 0
              THEN CAST(total_claim_amount AS DOUBLE) / CAST(annual_premium_sum AS DOUBLE) ELSE 0.0 END AS loss_ratio,
         CASE WHEN policy_tenure_years IS NOT NULL AND policy_tenure_years <> 0
              THEN CAST(total_claims AS DOUBLE) / policy_tenure_years ELSE 0.0 END AS claim_frequency_per_year
  FROM features
), ext AS (
  SELECT min(loss_ratio) AS l0, max(loss_ratio) AS l1, min(fraud_claims) AS f0, max(fraud_claims) AS f1,
         min(claim_frequency_per_year) AS c0, max(claim_frequency_per_year) AS c1 FROM valued
), risk AS (
  SELECT v.*,
         50 * CASE WHEN l1 > l0 THEN (loss_ratio - l0) / (l1 - l0) ELSE 0 END
         + 30 * CASE WHEN f1 > f0 THEN CAST(fraud_claims - f0 AS DOUBLE) / (f1 - f0) ELSE 0 END
         + 20 * CASE WHEN c1 > c0 THEN (claim_frequency_per_year - c0) / (c1 - c0) ELSE 0 END AS risk_score
  FROM valued v, ext
), segmented AS (
  SELECT *, CASE WHEN lifetime_value >= 0 AND risk_score <= 40 THEN 'Premium Partner'
                 WHEN lifetime_value >= 0 AND risk_score > 40 AND risk_score <= 60 THEN 'Growth Prospect'
                 WHEN lifetime_value < 0 AND risk_score > 60 THEN 'Risk Management'
                 ELSE 'Watch List' END AS segment
  FROM risk
)
