-- Active premium, claim totals and loss ratio per policy type and start year.
WITH per_policy AS (
  SELECT policy_id, count(*) AS n, sum(claim_amount) AS amount FROM claims
  WHERE policy_id IS NOT NULL GROUP BY policy_id
), grouped AS (
  SELECT p.policy_type, year(CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END) AS start_year, count(*) AS policies,
         COALESCE(sum(pp.n), 0) AS claims, COALESCE(sum(pp.amount), 0) AS claim_total,
         COALESCE(sum(CASE WHEN p.status = 'ACTIVE' THEN p.annual_premium END), 0) AS active_premium
  FROM policies p LEFT JOIN per_policy pp ON pp.policy_id = p.policy_id
  GROUP BY p.policy_type, year(CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END)
)
SELECT policy_type, start_year, policies, claims, claim_total, active_premium,
       CASE WHEN active_premium <> 0 THEN CAST(claim_total AS DOUBLE) / CAST(active_premium AS DOUBLE)
            ELSE 0.0 END AS loss_ratio
FROM grouped ORDER BY policy_type NULLS LAST, start_year NULLS LAST
