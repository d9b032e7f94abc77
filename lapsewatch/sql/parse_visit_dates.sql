-- parse_visit_dates
SELECT line_no, date_raw AS last_visit_date_raw, last_visit_date FROM visit_rows
