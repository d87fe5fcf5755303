-- Fraud checks whose claim id names no claim.
SELECT detection_id, claim_id, is_fraudulent FROM fraud_detection f
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = f.claim_id)
