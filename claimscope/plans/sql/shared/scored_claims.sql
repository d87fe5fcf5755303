WITH enriched AS (
  SELECT c.claim_id, c.policy_id, p.customer_id, c.policy_number, p.policy_type,
         CASE WHEN regexp_full_match(c.claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
         CASE WHEN regexp_full_match(p.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         COALESCE(c.claim_amount, 0) AS claim_amount,
         COALESCE(p.coverage_amount, 0) AS coverage_amount,
         COALESCE(p.annual_premium, 0) AS annual_premium,
         c.status AS claim_status, p.status AS policy_status, cu.age
  FROM claims c
  LEFT JOIN policies p ON c.policy_id = p.policy_id
  LEFT JOIN customers cu ON p.customer_id = cu.customer_id
), fences AS (
  SELECT policy_type, count(*) AS claims,
         quantile_cont(CAST(claim_amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(claim_amount AS DOUBLE), 0.75) AS q3
  FROM enriched GROUP BY policy_type
), scored AS (
  SELECT e.claim_id, e.customer_id, e.policy_type, e.claim_amount, cn.n AS customer_claims,
         CASE WHEN e.coverage_amount <> 0
              THEN CAST(e.claim_amount AS DOUBLE) / CAST(e.coverage_amount AS DOUBLE) END AS coverage_ratio,
         CASE WHEN e.coverage_amount = 0 THEN 50.0
              ELSE least(50.0, 50.0 * (CAST(e.claim_amount AS DOUBLE) / CAST(e.coverage_amount AS DOUBLE)))
         END AS score_coverage,
         date_diff('day', e.start_date, e.claim_date) AS days_since_start,
         CASE WHEN date_diff('day', e.start_date, e.claim_date) < 30 THEN 30 ELSE 0 END AS score_timing,
         CAST(least(greatest(5 * (cn.n - 1), 0), 20) AS INTEGER) AS score_history,
         COALESCE(CAST(e.claim_amount AS DOUBLE) < f.q1 - 1.5 * (f.q3 - f.q1)
                  OR CAST(e.claim_amount AS DOUBLE) > f.q3 + 1.5 * (f.q3 - f.q1), false) AS is_outlier
  FROM enriched e
  JOIN fences f ON e.policy_type IS NOT DISTINCT FROM f.policy_type
  JOIN (SELECT customer_id, count(*) AS n FROM enriched GROUP BY customer_id) cn
    ON e.customer_id IS NOT DISTINCT FROM cn.customer_id
), reasons AS (
  SELECT *, concat_ws(', ',
           CASE WHEN score_history > 0 THEN 'Multiple claims history' END,
           CASE WHEN score_coverage > 40 THEN 'High claim-to-coverage ratio' END,
           CASE WHEN score_timing > 0 THEN 'Early claim after policy start' END,
           CASE WHEN is_outlier THEN 'Statistical outlier in claim amount' END) AS joined,
         (CASE WHEN score_history > 0 THEN 1 ELSE 0 END + CASE WHEN score_coverage > 40 THEN 1 ELSE 0 END
          + CASE WHEN score_timing > 0 THEN 1 ELSE 0 END + CASE WHEN is_outlier THEN 1 ELSE 0 END) AS reason_count
  FROM scored
), report AS (
  SELECT claim_id, score_coverage, score_timing, score_history, reason_count, is_outlier,
         CAST(score_coverage + score_timing + score_history + 5 * reason_count AS DOUBLE) AS risk_score,
         CASE WHEN reason_count = 0 THEN 'Normal' ELSE joined END AS anomaly_reasons
  FROM reasons
)
