-- Confirmed fraud rows against claim rows per customer city.
WITH claim_rows AS (
  SELECT nullif(upper(trim(cu.city)), '') AS city, c.claim_id
  FROM claims c JOIN policies p USING (policy_id) JOIN customers cu ON cu.customer_id = p.customer_id
), fraud_rows AS (
  SELECT city, count(*) AS n FROM claim_rows r JOIN fraud_detection f ON f.claim_id = r.claim_id
  WHERE f.is_fraudulent GROUP BY city
)
SELECT c.city, count(*) AS claim_rows, coalesce(any_value(f.n), 0) AS fraud_rows,
       coalesce(any_value(f.n), 0) / count(*) AS fraud_rate
FROM claim_rows c LEFT JOIN fraud_rows f ON f.city IS NOT DISTINCT FROM c.city
GROUP BY c.city
