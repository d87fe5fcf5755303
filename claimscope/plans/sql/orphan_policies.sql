-- Policies whose holder is missing or unknown.
SELECT policy_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'missing customer_id' ELSE 'unknown customer_id' END AS reason
FROM policies p WHERE NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.customer_id = p.customer_id)
