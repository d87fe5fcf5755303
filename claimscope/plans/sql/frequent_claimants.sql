-- Customers with more than two claim rows dated in 2024, largest rounded total first.
SELECT cu.customer_id, cu.name AS customer_name, count(*) AS total_claims,
       round(sum(c.claim_amount), 2) AS total_claim_amount
FROM claims c
JOIN policies p ON c.policy_id = p.policy_id
JOIN customers cu ON p.customer_id = cu.customer_id
WHERE CASE WHEN regexp_full_match(c.claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) END BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY cu.customer_id, cu.name
HAVING count(*) > 2
ORDER BY total_claim_amount DESC NULLS LAST, cu.customer_id
