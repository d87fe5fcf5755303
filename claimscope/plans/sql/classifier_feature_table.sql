-- Index, the six model features as double with NaN as NULL, and the label.
SELECT Index,
       CASE WHEN isnan(F1) THEN NULL ELSE F1 END AS F1, CASE WHEN isnan(F2) THEN NULL ELSE F2 END AS F2,
       CASE WHEN isnan(F3) THEN NULL ELSE F3 END AS F3, CASE WHEN isnan(F4) THEN NULL ELSE F4 END AS F4,
       CAST(F19 AS DOUBLE) AS F19, CAST(F20 AS DOUBLE) AS F20, C
FROM training_rows
