-- Lifetime days F15 to F16, F16 month and Monday-0 weekday, and products.
WITH d AS (
  SELECT Index, CASE WHEN isnan(F4) THEN NULL ELSE F4 END AS F4,
         CAST(strptime(F15, '%Y-%m-%d') AS DATE) AS d15, CAST(strptime(F16, '%Y-%m-%d') AS DATE) AS d16
  FROM training_rows
)
SELECT Index, CAST(date_diff('day', d15, d16) AS INTEGER) AS F_Lifetime_Days,
       CAST(month(d16) AS INTEGER) AS F16_Month, CAST(isodow(d16) - 1 AS INTEGER) AS F16_DayOfWeek,
       F4 * date_diff('day', d15, d16) AS F4_x_Lifetime,
       CAST(date_diff('day', d15, d16) AS BIGINT) * date_diff('day', d15, d16) AS F_Lifetime_Days_sq
FROM d
