-- stream_benefit_totals
SELECT * FROM totals_guest_invoice
