-- orphan_benefit_lines
SELECT b.line_no, b.guest_code, b.invoice_no FROM clean_benefits b
WHERE b.invoice_no IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM invoice_rows i WHERE i.guest_code = b.guest_code AND i.invoice_no = b.invoice_no)
