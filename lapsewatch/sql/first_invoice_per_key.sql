-- first_invoice_per_key
SELECT guest_code, invoice_no, line_no, package_name, status, package_start_date, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY guest_code, invoice_no ORDER BY line_no) AS rn,
           count(*) OVER (PARTITION BY guest_code, invoice_no) AS copies
    FROM invoice_rows WHERE guest_code IS NOT NULL) WHERE rn = 1
