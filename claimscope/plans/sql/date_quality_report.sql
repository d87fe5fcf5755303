-- Missing, invalid and valid date text per book date column.
SELECT 'customers' AS table_name, 'registration_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE registration_date IS NULL) AS missing,
       count(*) FILTER (WHERE registration_date IS NOT NULL AND (CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS valid
FROM customers
UNION ALL
SELECT 'policies' AS table_name, 'start_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE start_date IS NULL) AS missing,
       count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS valid
FROM policies
UNION ALL
SELECT 'claims' AS table_name, 'claim_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE claim_date IS NULL) AS missing,
       count(*) FILTER (WHERE claim_date IS NOT NULL AND (CASE WHEN regexp_full_match(claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(claim_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS valid
FROM claims
UNION ALL
SELECT 'fraud_detection' AS table_name, 'detection_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE detection_date IS NULL) AS missing,
       count(*) FILTER (WHERE detection_date IS NOT NULL AND (CASE WHEN regexp_full_match(detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(detection_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(detection_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(detection_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS valid
FROM fraud_detection
