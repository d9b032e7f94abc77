-- package_name_mismatches
SELECT c.guest_code, c.invoice_no,
       coalesce(regexp_replace(lower(c.package_name), '[^a-z0-9]', '', 'g'), 'nan') AS invoice_key,
       count(*) AS lines,
       count(*) FILTER (WHERE b.name_key <> coalesce(regexp_replace(lower(c.package_name), '[^a-z0-9]', '', 'g'), 'nan')) AS differing_lines
FROM clean_invoices c JOIN clean_benefits b ON b.guest_code = c.guest_code AND b.invoice_no = c.invoice_no
GROUP BY 1, 2, 3 HAVING differing_lines > 0
