SELECT table_name, line_no, column_name, cell,
       CASE WHEN missing THEN 'missing' WHEN unreadable THEN 'unreadable' ELSE 'future' END AS fault
FROM (
    SELECT *, cell IS NULL OR lower(regexp_replace(cell, '^__WS__+|__WS__+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na') AS missing
    FROM (
        SELECT 'guest_visits' AS table_name, line_no, 'guest_code' AS column_name, guest_code_raw AS cell, false AS unreadable, false AS future FROM visit_rows
        UNION ALL SELECT 'guest_visits', line_no, 'last_visit_date', date_raw, last_visit_date IS NULL, last_visit_date > __TODAY__ FROM visit_rows
        UNION ALL SELECT 'package_invoices', line_no, 'guest_code', guest_code, false, false FROM package_invoices
        UNION ALL SELECT 'package_invoices', line_no, 'invoice_no', invoice_no, false, false FROM package_invoices
        UNION ALL SELECT 'package_invoices', line_no, 'package_start_date', package_start_date_raw, package_start_date IS NULL, false FROM invoice_rows
        UNION ALL SELECT 'benefit_lines', line_no, 'guest_code', guest_code, false, false FROM benefit_lines
        UNION ALL SELECT 'benefit_lines', line_no, 'invoice_no', invoice_no, false, false FROM benefit_lines
        UNION ALL SELECT 'benefit_lines', line_no, 'balance_qty', balance_raw, balance_qty IS NULL, false FROM benefit_rows))
WHERE missing OR unreadable OR future
