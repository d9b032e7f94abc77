-- as_of_snapshots
SELECT CAST(today AS DATE) AS as_of, match_reason, count(*) AS invoices, count(DISTINCT guest_code) AS guests
FROM decided_all WHERE mode = 'asof' AND match_reason IS NOT NULL GROUP BY 1, 2
