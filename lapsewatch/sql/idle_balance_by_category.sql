-- idle_balance_by_category
SELECT individual_category, count(*) AS lines, count(DISTINCT guest_code) AS guests,
       count(DISTINCT (guest_code, invoice_no)) AS invoices, sum(balance_qty) AS idle_sessions
FROM inactive_list WHERE match_reason = 'Active Package but Inactive' AND benefit_line_no IS NOT NULL
GROUP BY individual_category
