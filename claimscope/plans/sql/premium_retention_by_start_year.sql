-- Policies, premium and share of the start year's policies per start year and status.
WITH grouped AS (
  SELECT year(CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) AS start_year,
         status, count(*) AS policies, COALESCE(sum(annual_premium), 0) AS total_premium
  FROM policies GROUP BY 1, 2
)
SELECT start_year, status, policies, total_premium,
       CAST((2 * policies * 10000 + sum(policies) OVER (PARTITION BY start_year))
            // (2 * sum(policies) OVER (PARTITION BY start_year)) AS DOUBLE) / 100 AS policy_share
FROM grouped ORDER BY start_year NULLS LAST, status NULLS LAST
