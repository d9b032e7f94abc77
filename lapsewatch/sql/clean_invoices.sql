-- clean_invoices
SELECT * FROM clean_invoices
