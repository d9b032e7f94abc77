-- visit_fallback_rows
SELECT guest_code, invoice_no, package_start_date,
       CASE WHEN visit_date > __TODAY__ THEN 'future' ELSE 'missing' END AS reason
FROM decided WHERE visit_date IS NULL OR visit_date > __TODAY__
