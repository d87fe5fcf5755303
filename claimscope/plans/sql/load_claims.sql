-- Claim rows, copies kept, with claim dates parsed and the status renamed.
SELECT claim_id, policy_id, policy_number, CASE WHEN regexp_full_match(claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date, claim_amount, claim_type,
       status AS claim_status FROM claims
