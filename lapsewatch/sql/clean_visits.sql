-- clean_visits
SELECT guest_code, last_visit_date, phone, location_code, line_no FROM best_visits
