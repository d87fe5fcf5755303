-- Claims checked two or more times, with verdicts and first valid detection date.
SELECT claim_id, count(*) AS checks, count(*) FILTER (WHERE is_fraudulent) AS fraud_verdicts,
       min(CASE WHEN regexp_full_match(detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(detection_date, '%Y-%m-%d') AS DATE) END) AS first_detection
FROM fraud_detection GROUP BY claim_id HAVING count(*) >= 2
