-- visit_duplicate_guests
SELECT guest_code, count(*) AS rows, count(DISTINCT last_visit_date) AS distinct_dates,
       count(*) FILTER (WHERE last_visit_date > __TODAY__) AS future_rows, count(DISTINCT location_code) AS locations
FROM visit_rows WHERE guest_code IS NOT NULL GROUP BY guest_code HAVING count(*) >= 2
