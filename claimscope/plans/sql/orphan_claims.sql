-- Claim rows whose policy id is missing or unknown.
SELECT claim_id, policy_id,
       CASE WHEN policy_id IS NULL THEN 'missing policy_id' ELSE 'unknown policy_id' END AS reason
FROM claims c WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
