-- Policies with start dates parsed from exact ISO text.
SELECT policy_id, customer_id, policy_number, policy_type, annual_premium, coverage_amount,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date, status FROM policies
