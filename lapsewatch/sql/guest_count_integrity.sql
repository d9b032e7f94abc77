-- guest_count_integrity
SELECT f.final_guests, v.visit_unique_guests AS visit_guests, f.final_guests <= v.visit_unique_guests AS ok
FROM (SELECT count(DISTINCT guest_code) AS final_guests FROM decided WHERE match_reason IS NOT NULL) f, visit_counts v
