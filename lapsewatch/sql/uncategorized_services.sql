-- uncategorized_services
SELECT service_key, arg_min(benefit_name, line_no) AS example_name, count(*) AS lines,
       count(DISTINCT guest_code) AS guests, count(DISTINCT (guest_code, invoice_no)) AS packages
FROM (SELECT *, regexp_replace(lower(benefit_name), '[^a-z0-9]', '', 'g') AS service_key
      FROM clean_benefits WHERE benefit_name IS NOT NULL)
WHERE service_key NOT IN (SELECT service_key FROM category_dim)
GROUP BY service_key
