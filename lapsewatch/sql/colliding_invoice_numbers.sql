-- colliding_invoice_numbers
SELECT * FROM colliding
