-- benefit_totals_invoice
SELECT * FROM totals_invoice
