-- exact_duplicate_invoices
SELECT min(line_no) AS first_line_no, count(*) AS copies FROM package_invoices
GROUP BY guest_code, invoice_no, package_name, package_start_date, status HAVING count(*) >= 2
