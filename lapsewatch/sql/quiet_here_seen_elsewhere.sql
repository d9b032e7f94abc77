SELECT d.scope_location AS location_code, d.guest_code, d.invoice_no, d.match_reason, d.inactive_days,
       v.location_code AS seen_location, v.last_visit_date AS seen_on,
       CAST(floor(date_diff('microsecond', v.last_visit_date, __TODAY__) / 86400000000.0) AS INTEGER) AS days_since_seen
FROM decided_all d JOIN best_visits v USING (guest_code)
WHERE d.mode = 'loc' AND d.match_reason IS NOT NULL AND v.last_visit_date <= __TODAY__
  AND date_diff('microsecond', v.last_visit_date, __TODAY__) < __THRESHOLD__ * 86400000000
