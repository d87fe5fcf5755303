-- Claims whose copied policy number differs from the policy's.
SELECT c.claim_id, c.policy_id, c.policy_number AS claim_number, p.policy_number
FROM claims c JOIN policies p ON c.policy_id = p.policy_id
WHERE c.policy_number IS NOT NULL AND c.policy_number <> p.policy_number
