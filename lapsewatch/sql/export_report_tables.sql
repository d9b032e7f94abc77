-- export_report_tables
SELECT 'full_list' AS table_name, count(*) AS row_count FROM full_list
UNION ALL SELECT 'inactivity_list', count(*) FROM inactive_list
UNION ALL SELECT 'guest_summary_full', count(DISTINCT guest_code) FROM full_list
UNION ALL SELECT 'guest_summary_inactive', count(DISTINCT guest_code) FROM inactive_list
UNION ALL SELECT 'full_benefit_list', count(*) FROM full_benefit_list
UNION ALL SELECT 'full_benefit_list_inactive', count(*) FROM full_benefit_list_inactive
UNION ALL SELECT 'dated_status_pivot_full',
    (SELECT count(DISTINCT package_year_bucket) FROM full_benefit_list) * (SELECT count(DISTINCT effective_status) FROM full_benefit_list)
    + (SELECT count(DISTINCT package_year_bucket) FROM full_benefit_list) + (SELECT count(DISTINCT effective_status) FROM full_benefit_list) + 1
UNION ALL SELECT 'dated_status_pivot_inactive',
    (SELECT count(DISTINCT package_year_bucket) FROM full_benefit_list_inactive) * (SELECT count(DISTINCT effective_status) FROM full_benefit_list_inactive)
    + (SELECT count(DISTINCT package_year_bucket) FROM full_benefit_list_inactive) + (SELECT count(DISTINCT effective_status) FROM full_benefit_list_inactive) + 1
UNION ALL SELECT 'metric_value_table', (SELECT count(*) FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM visit_counts) ON COLUMNS(*) INTO NAME m VALUE v UNION ALL UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM invoice_counts) ON COLUMNS(*) INTO NAME m VALUE v UNION ALL UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM benefit_counts) ON COLUMNS(*) INTO NAME m VALUE v)) + 1
