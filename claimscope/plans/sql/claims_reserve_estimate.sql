-- Claims still to come per start year of the policies, by the chain-ladder method, valued at the end of 2024.
WITH started AS (
  SELECT policy_id, CAST(year(try_strptime(start_date, '%Y-%m-%d')) AS INTEGER) AS start_year FROM policies
  WHERE regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND year(try_strptime(start_date, '%Y-%m-%d')) <= 2024
), dated AS (
  SELECT DISTINCT ON (claim_id) claim_id, policy_id, claim_amount, year(try_strptime(claim_date, '%Y-%m-%d')) AS claim_year
  FROM claims WHERE regexp_full_match(claim_date, '\d{4}-\d{2}-\d{2}') AND year(try_strptime(claim_date, '%Y-%m-%d')) <= 2024
), known AS (
  SELECT y.start_year, k.lag, coalesce((SELECT sum(d.claim_amount) FROM dated d JOIN started s USING (policy_id)
         WHERE s.start_year = y.start_year AND greatest(d.claim_year - s.start_year, 0) <= k.lag), 0) AS total
  FROM (SELECT DISTINCT start_year FROM started) y, range(0, 200) k(lag) WHERE y.start_year + k.lag <= 2024
), factors AS (
  SELECT a.lag, coalesce(CAST(sum(b.total) AS DOUBLE) / nullif(CAST(sum(a.total) AS DOUBLE), 0), 1) AS factor
  FROM known a JOIN known b ON b.start_year = a.start_year AND b.lag = a.lag + 1 GROUP BY a.lag
), ultimate AS (
  SELECT k.start_year, any_value(k.total) AS total, any_value(k.total) * coalesce(product(f.factor), 1) AS ultimate
  FROM known k LEFT JOIN factors f ON f.lag >= k.lag WHERE k.lag = 2024 - k.start_year GROUP BY k.start_year
)
SELECT start_year, (SELECT count(*) FROM started s WHERE s.start_year = u.start_year) AS policies,
       total AS claims_to_date, ultimate AS ultimate_claims, ultimate - total AS reserve
FROM ultimate u
