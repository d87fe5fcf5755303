-- Missing values per training column in schema order, NaN counted as missing.
SELECT "column", missing FROM (
SELECT 0 AS pos, 'Index' AS "column", count(*) FILTER (WHERE Index IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 1 AS pos, 'F1' AS "column", count(*) FILTER (WHERE F1 IS NULL OR isnan(F1)) AS missing FROM training_rows
UNION ALL
SELECT 2 AS pos, 'F2' AS "column", count(*) FILTER (WHERE F2 IS NULL OR isnan(F2)) AS missing FROM training_rows
UNION ALL
SELECT 3 AS pos, 'F3' AS "column", count(*) FILTER (WHERE F3 IS NULL OR isnan(F3)) AS missing FROM training_rows
UNION ALL
SELECT 4 AS pos, 'F4' AS "column", count(*) FILTER (WHERE F4 IS NULL OR isnan(F4)) AS missing FROM training_rows
UNION ALL
SELECT 5 AS pos, 'F5' AS "column", count(*) FILTER (WHERE F5 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 6 AS pos, 'F6' AS "column", count(*) FILTER (WHERE F6 IS NULL OR isnan(F6)) AS missing FROM training_rows
UNION ALL
SELECT 7 AS pos, 'F7' AS "column", count(*) FILTER (WHERE F7 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 8 AS pos, 'F8' AS "column", count(*) FILTER (WHERE F8 IS NULL OR isnan(F8)) AS missing FROM training_rows
UNION ALL
SELECT 9 AS pos, 'F9' AS "column", count(*) FILTER (WHERE F9 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 10 AS pos, 'F10' AS "column", count(*) FILTER (WHERE F10 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 11 AS pos, 'F11' AS "column", count(*) FILTER (WHERE F11 IS NULL OR isnan(F11)) AS missing FROM training_rows
UNION ALL
SELECT 12 AS pos, 'F12' AS "column", count(*) FILTER (WHERE F12 IS NULL OR isnan(F12)) AS missing FROM training_rows
UNION ALL
SELECT 13 AS pos, 'F13' AS "column", count(*) FILTER (WHERE F13 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 14 AS pos, 'F14' AS "column", count(*) FILTER (WHERE F14 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 15 AS pos, 'F15' AS "column", count(*) FILTER (WHERE F15 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 16 AS pos, 'F16' AS "column", count(*) FILTER (WHERE F16 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 17 AS pos, 'F17' AS "column", count(*) FILTER (WHERE F17 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 18 AS pos, 'F18' AS "column", count(*) FILTER (WHERE F18 IS NULL OR isnan(F18)) AS missing FROM training_rows
UNION ALL
SELECT 19 AS pos, 'F19' AS "column", count(*) FILTER (WHERE F19 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 20 AS pos, 'F20' AS "column", count(*) FILTER (WHERE F20 IS NULL) AS missing FROM training_rows
UNION ALL
SELECT 21 AS pos, 'C' AS "column", count(*) FILTER (WHERE C IS NULL) AS missing FROM training_rows
) ORDER BY pos
