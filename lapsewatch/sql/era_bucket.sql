-- era_bucket
SELECT line_no, package_start_date,
       CASE WHEN package_start_date >= TIMESTAMP '2025-01-01 00:00:00' THEN '1st Jan 2025 till date'
            ELSE 'start of zenoti - 31st dec 2024' END AS era
FROM invoice_rows
