-- parse_package_start_dates
SELECT line_no, package_start_date_raw, package_start_date FROM invoice_rows
