-- category_duplicates
SELECT k.service_key, k.rows, k.categories, d.treatment_type AS chosen FROM (
    SELECT coalesce(regexp_replace(lower(service_name), '[^a-z0-9]', '', 'g'), 'nan') AS service_key,
           count(*) AS rows, count(DISTINCT treatment_type) AS categories
    FROM service_categories GROUP BY 1 HAVING count(*) >= 2) k
LEFT JOIN category_dim d USING (service_key)
