-- benefit_totals_guest_invoice
SELECT * FROM totals_guest_invoice
