-- category_lookup
SELECT n.benefit_name, regexp_replace(lower(n.benefit_name), '[^a-z0-9]', '', 'g') AS name_key,
       coalesce(c.treatment_type, 'Other') AS individual_category
FROM (SELECT DISTINCT benefit_name FROM benefit_lines WHERE benefit_name IS NOT NULL) n
LEFT JOIN category_dim c ON c.service_key = regexp_replace(lower(n.benefit_name), '[^a-z0-9]', '', 'g')
