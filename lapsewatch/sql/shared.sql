-- Common table expressions of the DuckDB statements that restate each report query.
-- __WS__ stands for the Unicode white-space class; __TODAY__ and __THRESHOLD__ for the run clock;
-- __MATCHING__ for the way in which benefits find their invoices.
visit_cells AS (
    SELECT line_no, location_code, phone,
           guest_code AS guest_code_raw,
           regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS code_t,
           last_visit_date AS date_raw,
           regexp_replace(last_visit_date, '^__WS__+|__WS__+$', '', 'g') AS date_t
    FROM guest_visits
),
invoice_cells AS (
    SELECT line_no, invoice_no, package_name, status,
           guest_code AS guest_code_raw,
           regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS code_t,
           package_start_date AS date_raw,
           regexp_replace(package_start_date, '^__WS__+|__WS__+$', '', 'g') AS date_t
    FROM package_invoices
),
date_cells AS (
    SELECT 'v' AS src, line_no, date_t AS t FROM visit_cells
    UNION ALL
    SELECT 'i' AS src, line_no, date_t AS t FROM invoice_cells
),
date_parts AS (
    SELECT src, line_no, t,
           regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
           TRY_CAST(t AS DOUBLE) AS num,
           regexp_extract(t, '^(\d{1,2})([-/.])(\d{1,2})([-/.])(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$',
                          ['d', 's1', 'm', 's2', 'y', 'hh', 'mi', 'ss']) AS df,
           regexp_extract(t, '^(\d{1,2})-([A-Za-z]{3})-(\d{4})$', ['d', 'mon', 'y']) AS mn,
           regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$',
                          ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS iso
    FROM date_cells
),
parsed_dates AS (
    SELECT src, line_no,
        CASE WHEN is_number THEN
            CASE WHEN num BETWEEN 20000 AND 60000
                 THEN TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(num * 86400000) AS BIGINT)) END
        ELSE coalesce(
            CASE WHEN df.y <> '' AND df.s1 = df.s2 THEN TRY(make_timestamp(
                CAST(df.y AS BIGINT), CAST(df.m AS BIGINT), CAST(df.d AS BIGINT),
                coalesce(TRY_CAST(df.hh AS BIGINT), 0), coalesce(TRY_CAST(df.mi AS BIGINT), 0),
                coalesce(TRY_CAST(df.ss AS DOUBLE), 0))) END,
            CASE WHEN mn.y <> '' THEN TRY(make_timestamp(
                CAST(mn.y AS BIGINT),
                list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(mn.mon)),
                CAST(mn.d AS BIGINT), 0, 0, 0)) END,
            CASE WHEN iso.y <> '' THEN TRY(make_timestamp(
                CAST(iso.y AS BIGINT), CAST(iso.m AS BIGINT), CAST(iso.d AS BIGINT),
                coalesce(TRY_CAST(iso.hh AS BIGINT), 0), coalesce(TRY_CAST(iso.mi AS BIGINT), 0),
                coalesce(TRY_CAST(iso.ss AS DOUBLE), 0))) END,
            CASE WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4}') THEN TRY(make_timestamp(
                CAST(df.y AS BIGINT), CAST(df.d AS BIGINT), CAST(df.m AS BIGINT), 0, 0, 0)) END)
        END AS ts
    FROM date_parts
),
visit_rows AS (
    SELECT v.line_no, v.location_code, v.phone, v.guest_code_raw, v.date_raw,
           CASE WHEN v.code_t = '' OR lower(v.code_t) IN ('nan', 'none', 'null', 'n/a', 'na') THEN NULL ELSE v.code_t END AS guest_code,
           p.ts AS last_visit_date
    FROM visit_cells v LEFT JOIN parsed_dates p ON p.src = 'v' AND p.line_no = v.line_no
),
best_visits AS (
    SELECT guest_code, last_visit_date, phone, location_code, line_no FROM (
        SELECT *, row_number() OVER (
            PARTITION BY guest_code
            ORDER BY CASE WHEN last_visit_date <= __TODAY__ THEN 0 ELSE 1 END,
                     CASE WHEN last_visit_date <= __TODAY__ THEN last_visit_date END DESC NULLS LAST,
                     line_no) AS rn
        FROM visit_rows WHERE guest_code IS NOT NULL) WHERE rn = 1
),
invoice_rows AS (
    SELECT i.line_no, i.invoice_no, i.package_name, i.status, i.date_raw AS package_start_date_raw,
           CASE WHEN i.code_t = '' OR lower(i.code_t) IN ('nan', 'none', 'null', 'n/a', 'na') THEN NULL ELSE i.code_t END AS guest_code,
           p.ts AS package_start_date
    FROM invoice_cells i LEFT JOIN parsed_dates p ON p.src = 'i' AND p.line_no = i.line_no
),
invoice_dedup AS (
    SELECT line_no FROM (SELECT COLUMNS(* EXCLUDE line_no), min(line_no) AS line_no FROM package_invoices GROUP BY ALL)
),
invoice_dedup_rows AS (
    SELECT r.* FROM invoice_rows r JOIN invoice_dedup d USING (line_no)
),
clean_invoices AS (
    SELECT line_no, guest_code, invoice_no, package_name, package_start_date, status,
           CASE WHEN package_start_date >= TIMESTAMP '2025-01-01 00:00:00' THEN '1st Jan 2025 till date'
                ELSE 'start of zenoti - 31st dec 2024' END AS package_year_bucket
    FROM (
        SELECT *, row_number() OVER (PARTITION BY guest_code, invoice_no ORDER BY line_no) AS rn
        FROM invoice_dedup_rows
        WHERE guest_code IS NOT NULL AND guest_code IN (SELECT guest_code FROM best_visits)
    ) WHERE rn = 1
),
benefit_rows AS (
    SELECT line_no, invoice_no, package_name, benefit_name, package_status, balance_qty AS balance_raw,
           CASE WHEN code_t = '' OR lower(code_t) IN ('nan', 'none', 'null', 'n/a', 'na') THEN NULL ELSE code_t END AS guest_code,
           CASE WHEN regexp_full_match(bal_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(bal_t AS DOUBLE)) THEN TRY_CAST(bal_t AS DOUBLE) END AS balance_qty,
           coalesce(regexp_replace(lower(package_name), '[^a-z0-9]', '', 'g'), 'nan') AS name_key
    FROM (SELECT *, regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS code_t,
                    regexp_replace(balance_qty, '^__WS__+|__WS__+$', '', 'g') AS bal_t
          FROM benefit_lines)
),
clean_benefits AS (
    SELECT line_no, guest_code, invoice_no, package_name, benefit_name, package_status, balance_qty, name_key
    FROM benefit_rows WHERE guest_code IS NOT NULL
),
totals_guest_invoice AS (
    SELECT guest_code, invoice_no, sum(balance_qty) AS balance_total,
           arg_min(package_status, line_no) FILTER (WHERE package_status IS NOT NULL) AS package_status,
           count(*) AS lines
    FROM clean_benefits WHERE invoice_no IS NOT NULL GROUP BY guest_code, invoice_no
),
totals_invoice_package AS (
    SELECT invoice_no, name_key, sum(balance_qty) AS balance_total,
           arg_min(package_status, line_no) FILTER (WHERE package_status IS NOT NULL) AS package_status,
           count(*) AS lines
    FROM benefit_rows WHERE invoice_no IS NOT NULL GROUP BY invoice_no, name_key
),
totals_invoice AS (
    SELECT invoice_no, sum(balance_qty) AS balance_total,
           arg_min(package_status, line_no) FILTER (WHERE package_status IS NOT NULL) AS package_status,
           count(*) AS lines
    FROM benefit_rows WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
best_visits_by_location AS (
    SELECT guest_code, last_visit_date, phone, location_code, line_no FROM (
        SELECT *, row_number() OVER (
            PARTITION BY location_code, guest_code
            ORDER BY CASE WHEN last_visit_date <= __TODAY__ THEN 0 ELSE 1 END,
                     CASE WHEN last_visit_date <= __TODAY__ THEN last_visit_date END DESC NULLS LAST,
                     line_no) AS rn
        FROM visit_rows WHERE guest_code IS NOT NULL) WHERE rn = 1
),
as_of_dates AS (
    SELECT unnest([TIMESTAMP '2026-01-01', TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01',
                   TIMESTAMP '2026-05-01', TIMESTAMP '2026-06-01', TIMESTAMP '2026-07-01']) AS as_of
),
best_visits_as_of AS (
    SELECT as_of, guest_code, last_visit_date, phone, location_code, line_no FROM (
        SELECT v.*, a.as_of, row_number() OVER (
            PARTITION BY a.as_of, v.guest_code
            ORDER BY CASE WHEN v.last_visit_date <= a.as_of THEN 0 ELSE 1 END,
                     CASE WHEN v.last_visit_date <= a.as_of THEN v.last_visit_date END DESC NULLS LAST,
                     v.line_no) AS rn
        FROM visit_rows v CROSS JOIN as_of_dates a WHERE v.guest_code IS NOT NULL) WHERE rn = 1
),
grain_all AS (
    SELECT 'gi' AS mode, __TODAY__ AS today, CAST(NULL AS VARCHAR) AS scope_location, c.*, v.phone,
           v.last_visit_date AS visit_date, v.location_code AS visit_location,
           t.balance_total AS balance_sessions, t.package_status AS benefit_status
    FROM clean_invoices c JOIN best_visits v USING (guest_code)
    LEFT JOIN totals_guest_invoice t ON t.guest_code = c.guest_code AND t.invoice_no = c.invoice_no
    UNION ALL
    SELECT 'ip', __TODAY__, NULL, c.*, v.phone, v.last_visit_date, v.location_code, t.balance_total, t.package_status
    FROM clean_invoices c JOIN best_visits v USING (guest_code)
    LEFT JOIN totals_invoice_package t ON t.invoice_no = c.invoice_no
        AND t.name_key = coalesce(regexp_replace(lower(c.package_name), '[^a-z0-9]', '', 'g'), 'nan')
    UNION ALL
    SELECT 'io', __TODAY__, NULL, c.*, v.phone, v.last_visit_date, v.location_code, t.balance_total, t.package_status
    FROM clean_invoices c JOIN best_visits v USING (guest_code)
    LEFT JOIN totals_invoice t ON t.invoice_no = c.invoice_no
    UNION ALL
    SELECT 'loc', __TODAY__, v.location_code, c.*, v.phone, v.last_visit_date, v.location_code, t.balance_total, t.package_status
    FROM clean_invoices c JOIN best_visits_by_location v USING (guest_code)
    LEFT JOIN totals_guest_invoice t ON t.guest_code = c.guest_code AND t.invoice_no = c.invoice_no
    UNION ALL
    SELECT 'asof', v.as_of, NULL, c.*, v.phone, v.last_visit_date, v.location_code, t.balance_total, t.package_status
    FROM clean_invoices c JOIN best_visits_as_of v USING (guest_code)
    LEFT JOIN totals_guest_invoice t ON t.guest_code = c.guest_code AND t.invoice_no = c.invoice_no
),
decided_all AS (
    SELECT *,
        CASE WHEN lower(eff_t) = 'closed' AND balance_sessions = 0 AND inactive_days >= __THRESHOLD__ THEN 'Fully Redeemed & Inactive'
             WHEN lower(eff_t) = 'active' AND inactive_days >= __THRESHOLD__ THEN 'Active Package but Inactive' END AS match_reason
    FROM (
        SELECT *, regexp_replace(effective_status, '^__WS__+|__WS__+$', '', 'g') AS eff_t FROM (
            SELECT *,
                CASE WHEN inactive_days >= __THRESHOLD__ THEN 'Inactive' ELSE 'Active' END AS customer_activity,
                CASE WHEN coalesce(benefit_status, status) IS NULL
                       OR regexp_replace(coalesce(benefit_status, status), '^__WS__+|__WS__+$', '', 'g') = ''
                       OR lower(regexp_replace(coalesce(benefit_status, status), '^__WS__+|__WS__+$', '', 'g')) = 'inactive'
                     THEN 'Closed' ELSE coalesce(benefit_status, status) END AS effective_status
            FROM (
                SELECT *, CAST(floor(date_diff('microsecond', last_visit_date, today) / 86400000000.0) AS INTEGER) AS inactive_days
                FROM (
                    SELECT *, coalesce(CASE WHEN NOT (visit_date > today) THEN visit_date END, package_start_date) AS last_visit_date
                    FROM grain_all))))
),
decided AS (SELECT * FROM decided_all WHERE mode = '__MATCHING__'),
category_dim AS (
    SELECT service_key, service_name, treatment_type, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY service_key ORDER BY line_no) AS rn FROM (
            SELECT *, coalesce(regexp_replace(lower(service_name), '[^a-z0-9]', '', 'g'), 'nan') AS service_key
            FROM service_categories WHERE treatment_type IS NOT NULL)) WHERE rn = 1
),
full_lines AS (
    SELECT d.*, b.line_no AS benefit_line_no, b.benefit_name, b.balance_qty AS line_balance,
           coalesce(c.treatment_type, 'Other') AS individual_category
    FROM decided d
    LEFT JOIN clean_benefits b ON b.guest_code = d.guest_code AND b.invoice_no IS NOT DISTINCT FROM d.invoice_no
    LEFT JOIN category_dim c ON b.benefit_name IS NOT NULL
        AND c.service_key = regexp_replace(lower(b.benefit_name), '[^a-z0-9]', '', 'g')
),
inactive_lines AS (SELECT * FROM full_lines WHERE match_reason IS NOT NULL),
full_summary AS (
    SELECT guest_code, count(DISTINCT individual_category) AS categories,
           array_to_string(list_sort(list_distinct(list(individual_category))), ', ') AS summary
    FROM full_lines GROUP BY guest_code
),
inactive_summary AS (
    SELECT guest_code, count(DISTINCT individual_category) AS categories,
           array_to_string(list_sort(list_distinct(list(individual_category))), ', ') AS summary
    FROM inactive_lines GROUP BY guest_code
),
full_list AS (
    SELECT l.guest_code, l.phone, l.invoice_no, l.package_name, l.package_start_date, l.last_visit_date,
           l.inactive_days, l.effective_status, l.customer_activity, l.benefit_line_no, l.benefit_name,
           l.line_balance AS balance_qty, l.individual_category, s.summary, l.package_year_bucket, l.match_reason
    FROM full_lines l JOIN full_summary s USING (guest_code)
),
inactive_list AS (
    SELECT l.guest_code, l.phone, l.invoice_no, l.package_name, l.package_start_date, l.last_visit_date,
           l.inactive_days, l.effective_status, l.customer_activity, l.benefit_line_no, l.benefit_name,
           l.line_balance AS balance_qty, l.individual_category, s.summary, l.package_year_bucket, l.match_reason
    FROM inactive_lines l JOIN inactive_summary s USING (guest_code)
),
full_benefit_list AS (
    SELECT DISTINCT guest_code, phone, invoice_no, package_name, package_start_date, last_visit_date, inactive_days,
           effective_status, customer_activity, summary, package_year_bucket, match_reason
    FROM full_list
),
full_benefit_list_inactive AS (
    SELECT DISTINCT guest_code, phone, invoice_no, package_name, package_start_date, last_visit_date, inactive_days,
           effective_status, customer_activity, summary, package_year_bucket, match_reason
    FROM inactive_list
),
visit_counts AS (
    SELECT count(*) AS visit_raw_rows,
           count(*) FILTER (WHERE guest_code IS NULL) AS visit_blank_guest_code_rows,
           count(DISTINCT guest_code) AS visit_unique_guests,
           count(guest_code) - count(DISTINCT guest_code) AS visit_duplicates_dropped
    FROM visit_rows
),
colliding AS (
    SELECT invoice_no, count(DISTINCT guest_code) AS guests,
           count(DISTINCT coalesce(regexp_replace(lower(package_name), '[^a-z0-9]', '', 'g'), 'nan')) = 1 AS same_package
    FROM clean_invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(DISTINCT guest_code) >= 2
),
invoice_counts AS (
    SELECT (SELECT count(*) FROM package_invoices) - count(*) AS invoicing_exact_duplicate_rows_dropped,
           count(*) AS invoicing_raw_rows,
           count(*) FILTER (WHERE guest_code IS NULL) AS invoicing_blank_guest_code_rows,
           count(DISTINCT guest_code) AS invoicing_unique_guests_before_scope,
           count(*) FILTER (WHERE guest_code IS NOT NULL AND guest_code NOT IN (SELECT guest_code FROM best_visits)) AS invoicing_rows_outside_visit_scope,
           count(DISTINCT guest_code) FILTER (WHERE guest_code IN (SELECT guest_code FROM best_visits)) AS invoicing_unique_guests,
           (SELECT count(*) FROM clean_invoices) AS invoice_rows_after_expand,
           (SELECT count(*) FROM colliding) AS invoicing_colliding_invoice_numbers
    FROM invoice_dedup_rows
),
benefit_counts AS (
    SELECT (SELECT count(*) FROM benefit_rows) AS benefit_raw_rows,
           (SELECT count(*) FROM benefit_rows WHERE guest_code IS NULL) AS benefit_blank_guest_code_rows,
           count(*) FILTER (WHERE visit_date IS NULL) AS guests_without_last_visit,
           count(*) FILTER (WHERE balance_sessions IS NULL) AS invoices_without_benefit_match,
           count(*) FILTER (WHERE visit_date > __TODAY__) AS future_last_visit_rows,
           count(*) FILTER (WHERE visit_date IS NULL OR visit_date > __TODAY__) AS last_visit_filled_from_creation_date,
           count(match_reason) AS final_report_rows,
           count(*) FILTER (WHERE match_reason = 'Fully Redeemed & Inactive') AS final_closed_redeemed,
           count(*) FILTER (WHERE match_reason = 'Active Package but Inactive') AS final_active_unused
    FROM decided
),
register_keys AS (
    SELECT DISTINCT regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS guest_code,
                    regexp_replace(invoice_no, '^__WS__+|__WS__+$', '', 'g') AS invoice_no
    FROM package_register
),
full_keys AS (
    SELECT DISTINCT regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS guest_code,
                    regexp_replace(invoice_no, '^__WS__+|__WS__+$', '', 'g') AS invoice_no
    FROM full_list
),
inactive_keys AS (
    SELECT DISTINCT regexp_replace(guest_code, '^__WS__+|__WS__+$', '', 'g') AS guest_code,
                    regexp_replace(invoice_no, '^__WS__+|__WS__+$', '', 'g') AS invoice_no
    FROM inactive_list
)
