-- inactive_days
SELECT guest_code, invoice_no, CASE WHEN NOT (visit_date > __TODAY__) THEN visit_date END AS visit_date,
       last_visit_date AS last_activity, inactive_days FROM decided
