-- inactivity_by_location
SELECT visit_location AS location_code, match_reason, count(*) AS invoices, count(DISTINCT guest_code) AS guests,
       sum(balance_sessions) AS balance
FROM decided WHERE match_reason IS NOT NULL GROUP BY 1, 2
