-- Mean premium (half-up to cents) and distinct customers per age band and policy type.
WITH joined AS (
  SELECT CASE WHEN age BETWEEN 18 AND 30 THEN 'Young' WHEN age BETWEEN 31 AND 50 THEN 'Middle-aged' WHEN age >= 51 THEN 'Senior' ELSE 'Other' END AS age_group, p.policy_type, p.annual_premium, p.customer_id
  FROM policies p JOIN customers cu ON p.customer_id = cu.customer_id
)
SELECT age_group, policy_type,
       CASE WHEN count(annual_premium) > 0 THEN CAST(sign(sum(annual_premium)) * ((2 * abs(CAST(sum(annual_premium) * 100 AS HUGEINT)) + count(annual_premium)) // (2 * count(annual_premium))) AS DOUBLE) / 100 END AS avg_premium,
       count(DISTINCT customer_id) AS customer_count
FROM joined GROUP BY age_group, policy_type
ORDER BY CASE age_group WHEN 'Young' THEN 0 WHEN 'Middle-aged' THEN 1 WHEN 'Senior' THEN 2 ELSE 3 END, policy_type NULLS FIRST
