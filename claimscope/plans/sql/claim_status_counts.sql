-- Claim rows per status text, largest first.
SELECT status, count(*) AS claims FROM claims GROUP BY status ORDER BY claims DESC, status
