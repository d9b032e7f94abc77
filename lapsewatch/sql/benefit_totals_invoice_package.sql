-- benefit_totals_invoice_package
SELECT * FROM totals_invoice_package
