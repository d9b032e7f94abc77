-- stream_invoice_dedup
SELECT p.* FROM package_invoices p JOIN invoice_dedup d USING (line_no)
