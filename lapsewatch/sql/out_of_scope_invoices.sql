-- out_of_scope_invoices
SELECT guest_code, count(*) AS invoice_rows FROM invoice_dedup_rows
WHERE guest_code IS NOT NULL AND guest_code NOT IN (SELECT guest_code FROM best_visits) GROUP BY guest_code
