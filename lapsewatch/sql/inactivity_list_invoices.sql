-- inactivity_list_invoices
SELECT guest_code, invoice_no, package_name, package_start_date, package_year_bucket, phone, last_visit_date,
       inactive_days, customer_activity, balance_sessions, effective_status, match_reason, line_no FROM decided WHERE match_reason IS NOT NULL
