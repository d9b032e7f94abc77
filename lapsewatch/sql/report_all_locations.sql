-- report_all_locations
SELECT scope_location AS location_code, guest_code, invoice_no, package_name, package_start_date, package_year_bucket, phone,
       last_visit_date, inactive_days, customer_activity, balance_sessions, effective_status, match_reason, line_no
FROM decided_all WHERE mode = 'loc' AND match_reason IS NOT NULL
