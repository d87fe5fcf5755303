-- Distinct stored policy type values.
SELECT DISTINCT policy_type FROM policies
