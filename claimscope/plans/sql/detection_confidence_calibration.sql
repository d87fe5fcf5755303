-- Share of checks confirmed as fraud per detection method and tenth of the confidence score.
WITH checks AS (
  SELECT coalesce(nullif(detected_by, ''), 'AUTOMATED_SYSTEM') AS method, is_fraudulent,
         CASE WHEN NOT isnan(confidence_score) AND confidence_score BETWEEN 0 AND 1
              THEN len(list_filter(range(1, 10), lambda t: confidence_score >= t / 10)) END AS tenth
  FROM fraud_detection
)
SELECT method AS detected_by, tenth AS score_tenth, count(*) AS checks,
       count(*) FILTER (WHERE is_fraudulent) AS frauds, count(*) FILTER (WHERE is_fraudulent) / count(*) AS fraud_share
FROM checks GROUP BY method, tenth
