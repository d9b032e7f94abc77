-- visit_quality_counts
SELECT * FROM visit_counts
