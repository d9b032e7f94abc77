SELECT branch, Metric, Value FROM (
    __WITH_EAST__
    SELECT 'east' AS branch, CAST(COLUMNS(*) AS VARCHAR), 'east_visits' AS visit_sheet_name, 'east_invoices' AS invoicing_sheet_name,
           'east_benefits' AS benefit_sheet_name, 'True' AS benefit_has_guest_code, '0' AS benefit_ambiguous_unresolved_rows
    FROM visit_counts, invoice_counts, benefit_counts
) UNPIVOT (Value FOR Metric IN (COLUMNS(* EXCLUDE branch)))
UNION ALL
SELECT branch, Metric, Value FROM (
    __WITH_WEST__
    SELECT 'west' AS branch, CAST(COLUMNS(* EXCLUDE benefit_blank_guest_code_rows) AS VARCHAR), '0' AS benefit_blank_guest_code_rows,
           'west_visits' AS visit_sheet_name, 'west_invoices' AS invoicing_sheet_name,
           'west_benefits' AS benefit_sheet_name, 'False' AS benefit_has_guest_code,
           CAST((SELECT count(*) FROM clean_invoices WHERE invoice_no IN (SELECT invoice_no FROM colliding)) AS VARCHAR) AS benefit_ambiguous_unresolved_rows
    FROM visit_counts, invoice_counts, benefit_counts
) UNPIVOT (Value FOR Metric IN (COLUMNS(* EXCLUDE branch)))
