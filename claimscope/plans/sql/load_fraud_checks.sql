-- Fraud checks with detection dates parsed and NaN scores as NULL.
SELECT detection_id, claim_id, is_fraudulent, detected_by, CASE WHEN regexp_full_match(detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(detection_date, '%Y-%m-%d') AS DATE) END AS detection_date,
       CASE WHEN isnan(confidence_score) THEN NULL ELSE confidence_score END AS confidence_score
FROM fraud_detection
