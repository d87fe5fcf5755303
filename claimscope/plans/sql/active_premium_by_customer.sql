-- Premium over each customer's ACTIVE policies.
SELECT customer_id, count(*) AS active_policies, sum(annual_premium) AS active_premium
FROM policies WHERE status = 'ACTIVE' AND customer_id IS NOT NULL GROUP BY customer_id
