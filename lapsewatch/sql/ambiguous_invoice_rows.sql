-- ambiguous_invoice_rows
SELECT guest_code, invoice_no, package_name, line_no FROM clean_invoices
WHERE invoice_no IN (SELECT invoice_no FROM colliding)
