-- reconcile_control_list
SELECT guest_code, invoice_no, 'report_only' AS side FROM (SELECT * FROM full_keys EXCEPT SELECT * FROM register_keys)
UNION ALL SELECT guest_code, invoice_no, 'register_only' FROM (SELECT * FROM register_keys EXCEPT SELECT * FROM full_keys)
