-- Customer, policy, claim and check rows, childless customers and policies kept.
SELECT cu.customer_id, p.policy_id, p.policy_type, p.annual_premium, CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END AS start_date,
       p.status AS policy_status, c.claim_id, c.claim_amount, CASE WHEN regexp_full_match(c.claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
       c.status AS claim_status, f.detection_id, f.is_fraudulent
FROM customers cu
LEFT JOIN policies p ON p.customer_id = cu.customer_id
LEFT JOIN claims c ON c.policy_id = p.policy_id
LEFT JOIN fraud_detection f ON f.claim_id = c.claim_id
