-- Claim ids delivered more than once.
SELECT claim_id, count(*) AS copies FROM claims GROUP BY claim_id HAVING count(*) >= 2 ORDER BY claim_id
