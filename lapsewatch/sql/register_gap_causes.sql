-- register_gap_causes
SELECT d.guest_code, d.invoice_no, d.side,
    CASE WHEN d.side = 'report_only' THEN
        CASE WHEN d.invoice_no IS NULL THEN 'null_invoice'
             WHEN EXISTS (SELECT 1 FROM register_keys r WHERE r.invoice_no = d.invoice_no
                          AND r.guest_code IS DISTINCT FROM d.guest_code) THEN 'invoice_under_other_guest'
             ELSE 'not_in_register' END
    ELSE
        CASE WHEN d.guest_code IS NULL OR d.guest_code = ''
                  OR lower(d.guest_code) IN ('nan', 'none', 'null', 'n/a', 'na') THEN 'blank_guest'
             WHEN d.invoice_no IS NULL THEN 'null_invoice'
             WHEN d.guest_code NOT IN (SELECT guest_code FROM best_visits) THEN 'guest_not_in_visits'
             WHEN NOT EXISTS (SELECT 1 FROM invoice_dedup_rows i WHERE i.guest_code = d.guest_code
                              AND regexp_replace(i.invoice_no, '^__WS__+|__WS__+$', '', 'g') = d.invoice_no) THEN 'invoice_not_invoiced'
             ELSE 'other' END
    END AS cause
FROM (
    SELECT guest_code, invoice_no, 'report_only' AS side FROM (SELECT * FROM full_keys EXCEPT SELECT * FROM register_keys)
    UNION ALL
    SELECT guest_code, invoice_no, 'register_only' FROM (SELECT * FROM register_keys EXCEPT SELECT * FROM full_keys)
) d
