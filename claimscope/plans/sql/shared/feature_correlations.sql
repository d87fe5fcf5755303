WITH derived AS (
  SELECT *, CAST(date_diff('day', CAST(strptime(F15, '%Y-%m-%d') AS DATE), CAST(strptime(F16, '%Y-%m-%d') AS DATE)) AS BIGINT) AS F_Lifetime_Days,
         month(CAST(strptime(F16, '%Y-%m-%d') AS DATE)) AS F16_Month,
         isodow(CAST(strptime(F16, '%Y-%m-%d') AS DATE)) - 1 AS F16_DayOfWeek
  FROM training_rows
), features AS (
  SELECT *, CASE WHEN isnan(F4) THEN NULL ELSE F4 END * F_Lifetime_Days AS F4_x_Lifetime,
         F_Lifetime_Days * F_Lifetime_Days AS F_Lifetime_Days_sq
  FROM derived
), long AS (
  -- one row per case and numeric feature that is present
  SELECT id, feature, value FROM (
    UNPIVOT (SELECT Index AS id, CAST(COLUMNS(* EXCLUDE (Index, F7, F10, F14, F15, F16, F17)) AS DOUBLE) FROM features)
    ON COLUMNS(* EXCLUDE id) INTO NAME feature VALUE value)
  WHERE NOT isnan(value)
), names AS (
  SELECT DISTINCT feature FROM long
), correlations AS (
  SELECT x.feature AS feature_a, y.feature AS feature_b,
         CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
              THEN CASE WHEN x.feature = y.feature THEN 1.0 ELSE corr(a.value, b.value) END END AS corr
  FROM names x CROSS JOIN names y
  LEFT JOIN long a ON a.feature = x.feature
  LEFT JOIN long b ON b.feature = y.feature AND b.id = a.id
  WHERE a.id IS NULL OR b.id IS NOT NULL
  GROUP BY x.feature, y.feature
)
