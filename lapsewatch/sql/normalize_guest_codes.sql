-- normalize_guest_codes
SELECT line_no, guest_code_raw, guest_code FROM visit_rows
