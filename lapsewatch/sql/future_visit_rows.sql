-- future_visit_rows
SELECT guest_code, invoice_no, visit_date AS reported_visit FROM decided WHERE visit_date > __TODAY__
