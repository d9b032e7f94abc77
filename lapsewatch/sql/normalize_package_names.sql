-- normalize_package_names
SELECT line_no, package_name, coalesce(regexp_replace(lower(package_name), '[^a-z0-9]', '', 'g'), 'nan') AS name_key FROM package_invoices
