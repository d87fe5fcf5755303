-- Count, mean, sample std, extremes and interpolated quartiles per numeric column.
SELECT "column", count, mean, std, min, q25, q50, q75, max FROM (
SELECT 0 AS pos, 'Index' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Index AS DOUBLE)) THEN NULL ELSE CAST(Index AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 1 AS pos, 'F1' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F1 AS DOUBLE)) THEN NULL ELSE CAST(F1 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 2 AS pos, 'F2' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F2 AS DOUBLE)) THEN NULL ELSE CAST(F2 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 3 AS pos, 'F3' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F3 AS DOUBLE)) THEN NULL ELSE CAST(F3 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 4 AS pos, 'F4' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F4 AS DOUBLE)) THEN NULL ELSE CAST(F4 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 5 AS pos, 'F5' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F5 AS DOUBLE)) THEN NULL ELSE CAST(F5 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 6 AS pos, 'F6' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F6 AS DOUBLE)) THEN NULL ELSE CAST(F6 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 7 AS pos, 'F8' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F8 AS DOUBLE)) THEN NULL ELSE CAST(F8 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 8 AS pos, 'F9' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F9 AS DOUBLE)) THEN NULL ELSE CAST(F9 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 9 AS pos, 'F11' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F11 AS DOUBLE)) THEN NULL ELSE CAST(F11 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 10 AS pos, 'F12' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F12 AS DOUBLE)) THEN NULL ELSE CAST(F12 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 11 AS pos, 'F13' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F13 AS DOUBLE)) THEN NULL ELSE CAST(F13 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 12 AS pos, 'F18' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F18 AS DOUBLE)) THEN NULL ELSE CAST(F18 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 13 AS pos, 'F19' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F19 AS DOUBLE)) THEN NULL ELSE CAST(F19 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 14 AS pos, 'F20' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(F20 AS DOUBLE)) THEN NULL ELSE CAST(F20 AS DOUBLE) END AS v FROM training_rows)
UNION ALL
SELECT 15 AS pos, 'C' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(C AS DOUBLE)) THEN NULL ELSE CAST(C AS DOUBLE) END AS v FROM training_rows)
) ORDER BY pos
