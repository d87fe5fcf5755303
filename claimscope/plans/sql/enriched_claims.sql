-- Every claim row with its policy and customer, numeric gaps zero-filled, dates parsed.
WITH enriched AS (
  SELECT c.claim_id, c.policy_id, p.customer_id, c.policy_number, p.policy_type,
         CASE WHEN regexp_full_match(c.claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
         CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         COALESCE(c.claim_amount, 0) AS claim_amount,
         COALESCE(p.coverage_amount, 0) AS coverage_amount,
         COALESCE(p.annual_premium, 0) AS annual_premium,
         c.status AS claim_status, p.status AS policy_status, cu.age
  FROM claims c
  LEFT JOIN policies p ON c.policy_id = p.policy_id
  LEFT JOIN customers cu ON p.customer_id = cu.customer_id
)
SELECT * FROM enriched
