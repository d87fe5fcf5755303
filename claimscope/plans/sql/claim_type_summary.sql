-- Claim rows, total and mean amount, and denied and approved shares per claim type.
SELECT claim_type, count(*) AS claims, sum(claim_amount) AS total_amount,
       CASE WHEN count(claim_amount) > 0 THEN CAST(sign(sum(claim_amount)) * ((2 * abs(CAST(sum(claim_amount) * 100 AS HUGEINT)) + count(claim_amount)) // (2 * count(claim_amount))) AS DOUBLE) / 100 END AS avg_amount,
       CASE WHEN count(*) > 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE status = 'DENIED') * 100 AS DECIMAL(38,2))) * ((2 * abs(CAST(CAST(count(*) FILTER (WHERE status = 'DENIED') * 100 AS DECIMAL(38,2)) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS denied_share,
       CASE WHEN count(*) > 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE status = 'APPROVED') * 100 AS DECIMAL(38,2))) * ((2 * abs(CAST(CAST(count(*) FILTER (WHERE status = 'APPROVED') * 100 AS DECIMAL(38,2)) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS approved_share
FROM claims GROUP BY claim_type
ORDER BY total_amount DESC NULLS LAST, claim_type NULLS LAST
