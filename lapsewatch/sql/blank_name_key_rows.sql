-- blank_name_key_rows
SELECT source, name_key, count(*) AS rows FROM (
    SELECT 'invoices' AS source, coalesce(regexp_replace(lower(package_name), '[^a-z0-9]', '', 'g'), 'nan') AS name_key FROM package_invoices
    UNION ALL
    SELECT 'benefits', coalesce(regexp_replace(lower(package_name), '[^a-z0-9]', '', 'g'), 'nan') FROM benefit_lines)
WHERE name_key IN ('nan', '') GROUP BY source, name_key
